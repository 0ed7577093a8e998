"""Classify URLs by explicit rules, falling back to a weighted term blocklist matched with Aho-Corasick."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.llm.batches import map_texts

# Terms from adult, gambling, drug-selling and piracy sites that rarely appear in other URLs.
STRICT_TERMS = tuple(
    "porn porno pornography xxx hentai camgirl camgirls casino casinos sportsbook viagra cialis warez keygen".split()
)

# Weighted terms from those sites and from spam and ad networks. Each is harmless on its own.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult erotic escort escorts nude nudes sex sexy webcam".split(), 0.7
    ),
    **dict.fromkeys(
        "bet bets betting gambling jackpot lottery poker roulette slots".split(), 0.7
    ),
    **dict.fromkeys(
        "pills pharmacy steroids payday replica torrent cracked spam backlinks".split(),
        0.7,
    ),
    **dict.fromkeys(
        "ads adserver affiliate bonus click dating loan loans popup track tracker".split(),
        0.5,
    ),
    **dict.fromkeys(
        "buy cash cheap discount download free girls hot instant prize win".split(), 0.3
    ),
}

TERM_HITS_SCHEMA = "struct<strict: array<string>, soft: array<string>, soft_weight: double, rejected: boolean>"


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for rejecting URLs.

    A URL is rejected by any strict term, or by at least `min_soft_terms` distinct soft terms whose total weight
    reaches `min_soft_weight`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on a lower-case `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


DEFAULT_BLOCKLIST = TermBlocklist()


def classify_url(
    url: Column,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = DEFAULT_BLOCKLIST,
) -> dict[str, Column]:
    """Return the `host`, `path`, `rule`, `verdict` and blocklist `hits` columns, keyed by name.

    The host follows the first `://` and has A-Z lower-cased; a null URL or one without `://` has an empty host
    and path. The longest matching rule applies, and block rules win ties. If none matches, `rule` is null and the
    blocklist sets the verdict. The rules compile to a single expression, so use a few hundred at most.
    Rows are classified independently: duplicates get equal results, empty input returns no rows, and other columns
    are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rules_by_precedence = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules_by_precedence
    ]
    matched_rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    hits = find_term_hits(url, blocklist)
    verdict = F.coalesce(
        matched_rule["verdict"], F.when(hits["rejected"], "block").otherwise("allow")
    )
    return {
        "host": host,
        "path": path,
        "rule": matched_rule["name"],
        "verdict": verdict,
        "hits": hits,
    }


def find_term_hits(url: Column, blocklist: TermBlocklist = DEFAULT_BLOCKLIST) -> Column:
    """Return a struct of the distinct `strict` and `soft` terms anywhere in the URL, `soft_weight` and `rejected`.

    The URL is percent-decoded and matched case-insensitively. A term matches only if no letter is adjacent to it,
    so `sex` does not match `essex`. A null URL has no matches.
    """
    strict_terms = {term.casefold() for term in blocklist.strict}
    weights = {term.casefold(): weight for term, weight in blocklist.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in strict_terms | weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_terms(raw_url: str) -> tuple:
        padded = f" {unquote(raw_url).casefold()} "
        matches = automaton.iter(padded) if len(automaton) else ()
        hits = {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        soft_hits = sorted(hits - strict_terms)
        soft_weight = round(sum(weights[term] for term in soft_hits), 9)
        meets_soft_thresholds = (
            len(soft_hits) >= blocklist.min_soft_terms
            and soft_weight >= blocklist.min_soft_weight
        )
        return (
            sorted(hits & strict_terms),
            soft_hits,
            soft_weight,
            bool(hits & strict_terms) or meets_soft_thresholds,
        )

    return map_texts(match_terms, url, TERM_HITS_SCHEMA)
