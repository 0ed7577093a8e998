"""Tests for URL filtering. All URLs are synthetic test data."""

import re
from urllib.parse import unquote

from pyspark.sql import functions as F

from hazardlake.llm import queries
from hazardlake.llm.corpus import read_corpus
from hazardlake.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    UrlRule,
    TermBlocklist,
    classify_url,
    find_term_hits,
)
from tests.llm.support import write_corpus
from tests.support import collect_dicts, evaluate_expression, collect_sorted_tuples


def test_query_returns_expected_host_path_rule_and_verdict(spark, tmp_path):
    cases = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://casino.com/x": ("casino.com", "/x", "com/", "allow"),
        "http://casino.com?/x": ("casino.com", "", None, "block"),
        "https://M.Example.COM/en/1?a=/b#c": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://net/fr/#y": ("net", "/fr/", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://É.org/a\nb://c": ("É.org", "/a\nb://c", None, "allow"),
        "a.org/?to=http://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "casino.com/en/": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url, None) for page_id, url in enumerate(cases)]
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(tmp_path / "some", pages=pages * 2)
    )
    rows = sorted(
        collect_sorted_tuples(
            verdicts_df.select("page_id", "host", "path", "rule", "verdict")
        )
    )
    assert (
        [row[1:] for row in rows[::2]]
        == [row[1:] for row in rows[1::2]]
        == list(cases.values())
    )
    assert queries.url_verdicts(spark, write_corpus(tmp_path / "none")).isEmpty()


def test_rejects_url_with_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://x.org/Casino24": True,
        "http://x.org/%63asino": True,
        "http://x.org/" + "a-" * 500_000 + "casino": True,
        "http://specialist.org/essex/alphabets": False,
        "http://poker.org/poker/poker": False,
        "http://poker.org/bonus": True,
        "http://free.org/download": False,
        "http://free.org/download-cheap-hot": True,
    }
    assert evaluate_expression(
        spark, find_term_hits(F.col("value"))["rejected"], cases
    ) == list(cases.values())


def test_automaton_hits_match_naive_word_splitting(spark, sample_dir):
    pages_df = read_corpus(spark, sample_dir, "pages").select(
        "url", find_term_hits(F.col("url")).alias("hits")
    )
    rows = collect_dicts(pages_df)
    for row in rows:
        words = set(re.findall(r"[^\W\d_]+", unquote(row["url"]).lower()))
        assert row["hits"]["strict"] == sorted(words & set(STRICT_TERMS))
        assert row["hits"]["soft"] == sorted(words & set(SOFT_TERMS))
    assert 0 < sum(row["hits"]["rejected"] for row in rows) < len(rows) / 4


def test_block_rule_takes_precedence_on_tie_and_empty_blocklist_rejects_nothing(spark):
    verdict_col = classify_url(
        F.col("value"),
        [UrlRule("allow", "org"), UrlRule("block", "org")],
        TermBlocklist((), {}),
    )["verdict"]
    assert evaluate_expression(
        spark, verdict_col, ["http://a.org/", "http://casino.net/"]
    ) == ["block", "allow"]
