"""A lenient, single-pass tokenizer for real-world HTML that does not build a DOM tree."""

import re
from collections.abc import Iterator
from html import unescape

# Elements that continue a line of text. Any other tag ends the line.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr""".split()
)

# Elements without content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Every alternative can also end at the end of the input, which avoids repeatedly rescanning unclosed markup.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>])({_ATTRIBUTES})(?<!/)>(.*?)(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !(?=--).*?(?:--!?>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

TEXT = "text"
OPEN = "open"
CLOSE = "close"
RAW = "raw"


def tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (kind, tag, attributes, content) for each text run and tag, skipping comments and declarations.

    Raw-text elements such as script, style and title yield a single RAW token with their content. Tag names are
    lowercased; attributes and content are returned verbatim.
    """
    pos = 0
    for match in _MARKUP.finditer(html):
        start, end = match.span()
        if start > pos:
            yield TEXT, "", "", html[pos:start]
        pos = end
        raw_tag, raw_attributes, content, slash, tag, attributes = match.groups()
        if tag:
            yield CLOSE if slash else OPEN, tag.lower(), attributes, ""
        elif raw_tag:
            yield RAW, raw_tag.lower(), raw_attributes, content
    if pos < len(html):
        yield TEXT, "", "", html[pos:]


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse an attribute string into a dict keyed by lowercase name, keeping the first value of a duplicate name."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }


def join_text_runs(runs: list[str]) -> str:
    """Join text runs into one line, decoding HTML entities and collapsing and trimming whitespace."""
    return " ".join("".join(map(unescape, runs)).split())
