import html
import re
import time

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import queries
from hazardlake.llm.corpus import read_corpus
from hazardlake.llm.main_text import (
    extract_article,
    find_dense_regions,
    extract_main_text,
)
from tests.llm.support import prose, write_corpus
from tests.support import assert_same_rows, collect_dicts, evaluate_expression

FIRST, SECOND, OTHER = (prose(seed, 40) for seed in range(3))
PARAGRAPHS = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
BODY = f"<h1>Head</h1>{PARAGRAPHS}"
ARTICLE = f"Head {FIRST} Yes. {SECOND}"
LINKS = "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(20))


def test_extracts_complete_sample_articles_without_boilerplate(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = list(
        map(build_expected_row, collect_dicts(read_corpus(spark, sample_dir, "pages")))
    )
    assert_same_rows(queries.article_texts(spark, sample_dir), expected)


def test_dense_region_spans_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 80, 0, 0, 4, 0, 0, 0, 20, 20, 0, 0, 0, 30, 30]
    assert find_dense_regions(lengths, 3, 60) == [slice(4, 9), slice(17, 19)]
    assert find_dense_regions([3, 0, 0, 0, 8], 3, 60) == [slice(4, 5)]
    assert find_dense_regions([0, 0], 3, 60) == find_dense_regions([], 3, 60) == []


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Site</div><div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul></div><div>© Site</div>",
        f"<div class=a>Welcome</div><div class=b>{BODY}</div><div class=c>Small print</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}</table><center>Small print</center>",
        f"<header>{OTHER}</header><main>{BODY}</main><aside>{OTHER}</aside><footer>{OTHER}</footer>",
        f'<div id="cookieNotice">{OTHER}</div><div>{BODY}</div><div class="user-comments"><p>{OTHER * 9}</div>',
        f'<body class="nav-open"><div class="page has-sidebar"><div>{BODY}</div><div class=sidebar>{OTHER}</div></div>',
        f"<article><header><h1>Head</h1></header><p>{FIRST}<div class=ad>{OTHER}</div><p>Yes.<form>{OTHER}</form>"
        f"<div><div><div>{SECOND}</div></div></div><footer>{OTHER}</footer></article><div>{OTHER}</div>",
        f'<article>{BODY}</article><section id="comments"><article><p>{OTHER}</article></section>',
        f"<article>{BODY}<section><article><p>{OTHER}</article></section></article>",
        f'<article class="post comments-open">{BODY}</article>',
        f"<div class=a>{OTHER}</div><div class=b>{BODY}</div><div class=c>{f'<div class=d>{OTHER}</div>' * 9}</div>",
        f"<div class=a><h1>Head</h1></div><div class=b><p>{FIRST}<div class=ad>{OTHER}</div><p>Yes.</div>"
        f"<div class=c><ul>{LINKS}</ul></div><div class=b>{SECOND}</div>",
        f"<table><tr><td class=a>{OTHER}</td><td class=b>{BODY}</td><td class=c>{OTHER}</td></table>",
        f"<form><nav><ul>{LINKS}</ul><main>{BODY}</main></form>",
        f'<div>{BODY}</div><div hidden>{OTHER}</div><p style="display: none">{OTHER}<div role=dialog>{OTHER}</div>',
        f'<TITLE>{OTHER}</TITLE><SCRIPT>x = "</p><p>{OTHER}"</SCRIPT><!-- <p>{OTHER} --><DIV title="a > b">{BODY}',
        f"<article>{BODY}</article><article><h3>Teaser</h3><p>{OTHER}</article>",
        f"<div><article>{BODY}</article><ol><li><article><p>{OTHER}</article></ol></div>",
        f"<div class=a>{BODY}<h3>2 Comments</h3><div class=b>{OTHER}</div><div class=b>{OTHER}</div></div>",
        f"<div>We use cookies.</div><div>{BODY}</div><div>© Site</div>",
        f'<div class="layout sidebar-left"><div>{BODY}</div><div class=sidebar>{OTHER * 9}</div></div>',
        f"<div class=content-sidebar-wrap><article>{BODY}</article><div class=sidebar>{OTHER}</div></div>",
        f"<article>{BODY}</article><div class=sidebar><article><p>{OTHER * 9}</article></div>",
        f"<form><div id=menu>{LINKS}</div><div id=content>{BODY}</div><div id=footer>{OTHER}</div></form>",
        f"<div class=widget><div class=post>{BODY}</div></div><div class=widget>{OTHER}</div>",
        f"<div class=post><div class=entry-header><h1>Head</h1></div><div class=entry-content>{PARAGRAPHS}</div></div>",
        f"<header><h1>Site</h1></header><main><header><h1>Head</h1></header>{PARAGRAPHS}</main>",
        f"<h1>Site</h1><main>{BODY}</main>",
        f"<div><h1>Head</h1><div class=article-body>{PARAGRAPHS}</div></div>",
        f"<div><h1>Head</h1><section class=a>{FIRST}</section><section class=b>Yes.</section>"
        f"<section class=c>{SECOND}</section></div><div class=d>{OTHER}</div>",
        f'<article>{BODY}<div class=adbox>{OTHER}</div><div aria-label="Advertisement">{OTHER}</div></article>',
        f"<div><a name=top>{BODY}</div>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_article(page) == ARTICLE


def test_prefers_short_or_empty_article_over_surrounding_text():
    assert (
        extract_article(
            f"<article><h1>Head</h1><p>Yes.</article><div>{f'<p>{OTHER}' * 9}</div>"
        )
        == "Head Yes."
    )
    assert (
        extract_article(
            f"<header><h1>Site</h1><p>Motto</header><article></article><div class=sidebar>{OTHER}</div>"
        )
        == ""
    )


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = '<article><h2 id="social-life">Social life</h2><pre>x = 1 <span class="comment"># one</span></pre></article>'
    assert extract_article(page) == "Social life x = 1 # one"


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    block = " un<b>believ</b>able\n\t&amp;lt; 3 < 4&nbsp;&#233;&#x1F642;<br>x"
    assert (
        extract_article(f"<article><p>{block}</p><p><a href=/>link</a></article>")
        == "unbelievable &lt; 3 < 4 é🙂 x link"
    )


def test_preserves_lists_quotes_and_tables_in_article():
    inner_html = "<ul><li>a<li>b</ul><blockquote>c</blockquote><div><table><tr><td>d<tr><td>e<td>f</table></div><h2>g</h2>"
    for opening_tag in ("<article>", "<div>"):
        page = f"<nav>{OTHER}</nav>{opening_tag}<p>{FIRST}</p>{inner_html}<p>{SECOND}"
        assert extract_article(page) == f"{FIRST} a b c d e f g {SECOND}"


def test_handles_edge_case_pages(spark, tmp_path):
    paragraphs = prose(0, 300_000).split("\n")
    pages = [
        None,
        "",
        "plain words",
        f"<nav>{OTHER}</nav>",
        f"<ul>{LINKS}</ul>",
        "<p>cut <a href='",
        "<p>".join(paragraphs),
    ]
    expected = ["", "", "plain words", "", "", "cut", " ".join(paragraphs)]
    assert (
        evaluate_expression(spark, extract_main_text(F.col("value")), pages * 2)
        == expected * 2
    )
    assert queries.article_texts(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a b='", '<a b=">', "<!--", "<script>", "<div>", "</div>", "<b>x<i>", "<"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_article(piece * 50_000)
    assert time.process_time() - start_time < 5
