"""Extract the main text of an HTML page using its line-block distribution (text density).

Stripping the markup produces one line per text block, with blank lines at layout changes and in place of
boilerplate. Text lengths are summed over a sliding window of lines. A dense region is a run of non-zero windows in
which the sum reaches a threshold. The highest-scoring region is kept, along with regions that share its layout.

Minified pages have no line breaks to show their layout, and a sidebar can be longer than a short article. Stripping
therefore also uses markup hints: elements marked as menus, ads, comments and so on become blank lines, as does
everything outside a declared article. These hints can be wrong, since whole pages are sometimes wrapped in a form or
a "sidebar layout", so they are weighed against the location of the headline and the bulk of the text.
"""

import re
from collections import Counter, defaultdict
from itertools import chain, count, groupby
from typing import NamedTuple

from pyspark.sql import Column

from hazardlake.llm import markup
from hazardlake.llm.batches import map_texts

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 120

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Boilerplate hints that also appear on elements wrapping an article, by design or because of a missing end tag.
_WRAPPER_HINTS = frozenset("form header nav side sidebar widget".split())

# Headings that introduce the comments or related links after an article.
_END_OF_ARTICLE = re.compile(
    r"(?:(?:\d+|readers?'?) )?comments(?: \(\d+\))?|\d+ (?:comment|replies|responses)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)

# Class names and ids that mark the article itself, and those that only describe a state, such as `has-sidebar`.
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|main|post|story)(?:[-_]*(?:body|content|text))?", re.IGNORECASE
)
_STATE_NAME = re.compile(r"(?:category|has|is|no|tag|with)[-_]", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_LAYOUT_TAGS = frozenset("article center div main section table td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th".split())
_PAGE, _MAIN, _ARTICLE = range(3)

# Score multiplier for text with a headline, so that it outranks longer text without one, such as a comment thread.
_HEADLINE_WEIGHT = 8


def extract_main_text(
    html: Column,
    window_lines: int = WINDOW_LINES,
    min_chars: int = DENSITY_THRESHOLD_CHARS,
) -> Column:
    """Extract the article's text blocks from the full page and join them with spaces, in page order.

    A region is dense if `window_lines` lines contain at least `min_chars` of non-link text. On pages that never
    reach this threshold, the peak density is used instead. Ties for the main region go to the first one. Null input,
    or a page with only boilerplate and links, yields an empty string.
    Rows are processed independently of other rows and columns: duplicates get equal results, empty input gives none.
    """
    return map_texts(
        lambda page: extract_article(page, window_lines, min_chars), html, "string"
    )


def extract_article(
    html: str,
    window_lines: int = WINDOW_LINES,
    min_chars: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    lines = _trim_trailing_sections(
        _restrict_to_content_scope(
            _remove_boilerplate(_html_to_lines(html), min_chars)
        ),
        min_chars,
    )
    regions = find_dense_regions(
        [line.length for line in lines], window_lines, min_chars
    )
    return " ".join(
        line.text for line in _select_article_lines(lines, regions) if line.text
    )


def find_dense_regions(
    lengths: list[int], window_lines: int, min_chars: int
) -> list[slice]:
    """Return a slice of lines for each run of non-zero window sums that reaches the density threshold."""
    window_sums = [sum(lengths[i : i + window_lines]) for i in range(len(lengths))]
    threshold = min(min_chars, max(window_sums, default=0))
    runs = (
        list(run)
        for has_text, run in groupby(
            range(len(window_sums)), lambda i: window_sums[i] > 0
        )
        if has_text
    )
    return [
        slice(next(i for i in run if lengths[i]), run[-1] + 1)
        for run in runs
        if any(window_sums[i] >= threshold for i in run)
    ]


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors. Elements get sequential ids as they open.

    `look` is the tag and class. `container` is the nearest layout element, `outer` the next one up, and `trail` a hash
    of the `look` of every enclosing layout element. `declarer` is the element that set `scope`. `furniture` flags
    definite boilerplate, and `suspect` is the nearest element that is boilerplate unless it wraps the article.
    """

    tag: str = ""
    look: str = ""
    container: int = 0
    outer: int = 0
    trail: int = 0
    scope: int = _PAGE
    declarer: int = 0
    suspect: int = 0
    furniture: bool = False
    linked: bool = False
    is_code: bool = False


class _Line(NamedTuple):
    """A text block with its enclosing element and length. Link-heavy blocks outside an article have length 0."""

    element: _Element
    text: str = ""
    length: int = 0

    @property
    def is_headline(self) -> bool:
        return self.length > 0 and self.element.tag == "h1"

    def blanked(self, keep_headline: bool) -> "_Line":
        """Return a blank copy. A kept headline has length 0, but a following article without one can still use it."""
        return _Line(
            self.element, self.text if keep_headline and self.is_headline else ""
        )


def _has_headline(lines: list[_Line]) -> bool:
    return any(line.is_headline for line in lines)


def _count_chars(lines: list[_Line]) -> int:
    return sum(line.length for line in lines)


def _select_article_lines(lines: list[_Line], regions: list[slice]) -> list[_Line]:
    """Return the lines of the main region, starting at its headline, and of the regions that continue it."""
    if not regions:
        return []

    def extend_to_headline(region: slice) -> slice:
        prev_idx = next(
            (i for i in range(region.start - 1, -1, -1) if lines[i].text), region.start
        )
        should_extend = lines[prev_idx].element.tag == "h1" and not _has_headline(
            lines[region]
        )
        return slice(prev_idx, region.stop) if should_extend else region

    def score_region(region: slice) -> int:
        region_lines = lines[extend_to_headline(region)]
        return _count_chars(region_lines) * _HEADLINE_WEIGHT ** _has_headline(
            region_lines
        )

    def get_dominant_element(region: slice) -> _Element:
        return max(lines[region], key=lambda line: line.length).element

    main_region = max(regions, key=score_region)
    body, main_region = get_dominant_element(main_region), extend_to_headline(
        main_region
    )
    selected = [
        main_region,
        *(
            region
            for region in regions
            if get_dominant_element(region).trail == body.trail
        ),
    ]
    h1_idx = next(
        (i for i in range(main_region.start, main_region.stop) if lines[i].is_headline),
        None,
    )

    # Embedded content, such as an ad or a table, drops the density to zero without closing the enclosing container.
    # If the headline is a sibling of that container, so are the article's other sections.
    is_multipart = (
        h1_idx is not None and lines[h1_idx].element.container == body.outer > 0
    )
    container_id = body.outer if is_multipart else body.container
    siblings = [
        i
        for i, (element, _, length) in enumerate(lines)
        if length
        and (
            element.container == container_id > 0
            or is_multipart
            and element.outer == container_id
        )
    ]
    if siblings:
        selected.append(slice(siblings[0], siblings[-1] + 1))
    indices = sorted(
        {i for region in selected for i in range(region.start, region.stop)}
    )
    if (
        h1_idx is not None
        and body.scope == _PAGE
        and not _has_headline([lines[i] for i in indices if i < h1_idx])
    ):
        indices = [i for i in indices if i >= h1_idx]
    return [lines[i] for i in indices]


def _html_to_lines(html: str) -> list[_Line]:
    lines = []
    runs = []
    link_chars = 0
    stack = _ElementStack()
    blocks_per_container = Counter()
    for kind, tag, attributes, content in chain(
        markup.tokenize_html(html), [(markup.OPEN, "br", "", "")]
    ):
        enclosing = stack.innermost
        if kind == markup.TEXT and not enclosing.furniture:
            runs.append(content)
            link_chars += len(content) if enclosing.linked else 0
        if kind in (markup.TEXT, markup.RAW):
            continue
        stack.pass_tag(kind, tag, attributes)
        if tag in markup.INLINE_TAGS:
            continue
        if text := markup.join_text_runs(runs):
            is_menu = enclosing.scope != _ARTICLE and 2 * link_chars > len(text)
            lines.append(_Line(enclosing, text, 0 if is_menu else len(text)))
            blocks_per_container[enclosing.container] += (
                enclosing.tag not in _LAYOUT_TAGS
            )
        runs, link_chars = [], 0
        if tag in _LAYOUT_TAGS or tag in BOILERPLATE_TAGS:
            # A container with the same tag and class as the previous one continues a series; others start a section.
            # Divs without a class or id are indistinguishable, so they form a series only as single paragraphs.
            previous = stack.last_closed
            ends_series = (
                previous.look == "div " and blocks_per_container[previous.container] > 1
            )
            starts_section = kind == markup.OPEN and (
                stack.innermost.look != previous.look or ends_series
            )
            lines += [_Line(enclosing)] * (2 if starts_section else 1)
    return lines


class _ElementStack:
    """Stack of open elements. An end tag closes everything opened since its start tag, and is ignored if unmatched."""

    def __init__(self):
        self._stack = [_Element()]
        self.counts = Counter()
        self.last_closed = _Element()
        self._numbers = count(1)

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def pass_tag(self, kind: str, tag: str, attributes: str) -> None:
        if self.counts[tag] and (
            kind == markup.CLOSE
            or tag == self.innermost.tag
            and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            while self._close().tag != tag:
                continue
        if (
            kind == markup.OPEN
            and tag not in markup.VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            self._stack.append(
                _create_element(
                    self.innermost,
                    tag,
                    markup.parse_attributes(attributes),
                    next(self._numbers),
                )
            )
            self.counts[tag] += 1

    def _close(self) -> _Element:
        self.last_closed = self._stack.pop()
        self.counts[self.last_closed.tag] -= 1
        return self.last_closed


def _create_element(
    parent: _Element, tag: str, attributes: dict[str, str], element_id: int
) -> _Element:
    signature = f"{tag} {attributes.get('class') or attributes.get('id', '').rstrip('0123456789')}"
    in_link = parent.linked or tag == "a" and "href" in attributes
    element = parent._replace(
        tag=tag,
        look=signature,
        linked=in_link,
        is_code=parent.is_code or tag in ("code", "pre"),
    )
    if tag in _LAYOUT_TAGS:
        element = element._replace(
            container=element_id,
            outer=parent.container,
            trail=hash((parent.trail, signature)),
        )

    role = attributes.get("role", "").lower()
    names = [] if element.is_code else _element_names(tag, attributes)
    has_article_name = any(map(_ARTICLE_NAME.fullmatch, names))
    words = {
        word.lower()
        for name in names
        if not _STATE_NAME.match(name)
        for word in _NAME_WORD.findall(name)
    }
    if tag in ("html", "body", "main") or tag == "article" and has_article_name:
        words = set()
    hints = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    if parent.scope == _ARTICLE:
        # A header inside an article contains its headline, so it is not boilerplate.
        hints -= {"header"}
    if (
        "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
        or role in BOILERPLATE_ROLES
    ):
        return element._replace(furniture=True)
    if hints:
        may_wrap_article = (
            hints <= _WRAPPER_HINTS
            and parent.scope != _ARTICLE
            and tag not in markup.INLINE_TAGS
        )
        return (
            element._replace(suspect=element_id)
            if may_wrap_article
            else element._replace(furniture=True)
        )

    if "article" in (tag, role):
        # A nested article is usually a comment on the outer one.
        return element._replace(
            scope=_MAIN if parent.scope == _ARTICLE else _ARTICLE, declarer=element_id
        )
    if ("main" in (tag, role) or has_article_name) and parent.scope != _ARTICLE:
        return element._replace(scope=_MAIN, declarer=element_id)
    return element


def _element_names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Return the class names, id and ARIA label, skipping heading ids and multi-word labels as they repeat content."""
    label = attributes.get("aria-label", "")
    html_id = "" if tag in _HEADINGS else attributes.get("id", "")
    return f"{attributes.get('class', '')} {html_id} {'' if ' ' in label else label}".split()


def _remove_boilerplate(lines: list[_Line], min_chars: int) -> list[_Line]:
    """Blank suspected boilerplate or, if a suspected element wraps the article, everything except that wrapper.

    A wrapper must contain either a declared article or main section, or a headline and `min_chars` of text. It must
    also outscore the text outside all suspected elements.
    """
    lines_by_suspect = defaultdict(list, {0: []})
    for line in lines:
        lines_by_suspect[line.element.suspect].append(line)

    def score_wrapper(suspect_id: int) -> int:
        group = lines_by_suspect[suspect_id]
        declares_scope = any(line.element.declarer > suspect_id for line in group)
        exponent = (
            declares_scope
            + (
                _has_headline(group)
                and (not suspect_id or _count_chars(group) >= min_chars)
            )
            - bool(suspect_id)
        )
        return _count_chars(group) * _HEADLINE_WEIGHT**exponent if exponent >= 0 else 0

    wrapper_id = max(lines_by_suspect, key=score_wrapper)
    return [
        (
            line
            if line.element.suspect == wrapper_id
            else line.blanked(line.element.scope > _PAGE)
        )
        for line in lines
    ]


def _restrict_to_content_scope(lines: list[_Line]) -> list[_Line]:
    """Blank the lines outside the declared article or main section, and drop the blank lines inside it.

    A scope with under 10% of the text, such as a teaser card, is ignored unless it contains the only headline.
    If any article has a headline, articles without one are treated as teasers or comments.
    """
    headlines = [line.element for line in lines if line.is_headline]

    def is_valid_scope(scope: int) -> bool:
        scoped_lines = [
            line for line in lines if line.length and line.element.scope >= scope
        ]
        has_sole_headline = (
            len(headlines) == 1
            and headlines[0].scope >= scope
            and len(scoped_lines) > 1
        )
        return has_sole_headline or 10 * _count_chars(scoped_lines) >= _count_chars(
            lines
        )

    content_scope = next(filter(is_valid_scope, (_ARTICLE, _MAIN)), _PAGE)
    if content_scope == _PAGE:
        return lines
    titled_articles = {
        element.declarer
        for element in headlines
        if element.scope == content_scope == _ARTICLE
    }

    def is_in_scope(line: _Line) -> bool:
        return line.element.scope >= content_scope and (
            not titled_articles or line.element.declarer in titled_articles
        )

    compacted = (line for line in lines if line.text or not is_in_scope(line))
    return [
        line if is_in_scope(line) else line.blanked(content_scope == _MAIN)
        for line in compacted
    ]


def _trim_trailing_sections(lines: list[_Line], min_chars: int) -> list[_Line]:
    """Truncate at the first comments or related-links heading that is at least `min_chars` past the last headline."""
    h1_idx = max(
        (i for i, line in enumerate(lines) if line.is_headline), default=len(lines)
    )
    char_count = 0
    for i, (element, text, length) in enumerate(lines[h1_idx:], h1_idx):
        may_end_article = (
            element.tag in _HEADINGS
            and element.scope != _ARTICLE
            and char_count >= min_chars
        )
        if may_end_article and _END_OF_ARTICLE.fullmatch(text):
            return lines[:i]
        char_count += length
    return lines
