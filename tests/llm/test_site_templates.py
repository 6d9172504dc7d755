"""Test that extraction removes per-host templates and markup-identified boilerplate but keeps articles, using synthetic pages."""

import re
from html import unescape

import pytest

from claimloom.llm import jobs
from claimloom.llm.corpus import Corpus
from claimloom.llm.html_tree import ParsedPage
from claimloom.llm.site_templates import (
    extract_main_text,
    match_page_templates,
    find_site_templates,
)
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_folder

PAGE_SCHEMA = "page_id long, url string, html string"
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("News", "Sport", "Weather")
)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\tb <b>c</b>d&nbsp;&amp;&#233;&lt;p&gt;<p>e<br>f",
            "a b cd &é<p>\ne\nf",
        ),
        ("plain 1 < 2 & more", "plain 1 < 2 & more"),
        (
            "<TITLE>t</TITLE><script>x='</p>'</script><style>p{}</style><!-- <p>c</p> --><P title='a>b'>x",
            "x",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<b><p>a</b>b</p></i></div>c", "ab\nc"),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>x</p><aside>s</aside><footer>f</footer>",
            "x",
        ),
        (
            "<div class=top-ad>a</div><div id=cookieNotice>c</div><p class='lead shadow'>x<form>f</form><p hidden>h",
            "x",
        ),
        (
            "<div>o</div><main><p>x</p><div class=comments><article>long reply</article></div></main>",
            "x",
        ),
        (
            "<article><header><h1>T</h1></header><p>x</p><div class=share>s</div><footer>f</footer></article>o",
            "T\nx",
        ),
        (
            "<main class='tag-ads comments-open'><header><h1>T</h1></header>x</main>",
            "T\nx",
        ),
        (
            "<div><h1>T</h1>a story at length</div><article>teaser</article>",
            "T\na story at length",
        ),
        ("<article><h1>T</h1>x</article><article>teaser of another</article>", "T\nx"),
        (
            "<form><div class=sidebar-page><h1>T</h1><p>story</p><div class=sidebar>s</div></div></form>",
            "T\nstory",
        ),
        (
            f"<ul>{LINKS}</ul><div><h1>T</h1><p>the <a href=x>story</a></p></div><div>o</div>",
            "T\nthe story",
        ),
    ],
)
def test_extracts_main_text_from_markup_without_templates(html, text):
    assert ParsedPage(html).main_text(()) == text


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<div><i></b>", "<a href='"])
def test_parses_deep_and_malformed_nesting_in_linear_time(opening):
    assert ParsedPage("x" + opening * 100_000).main_text(()) == "x"


def test_removes_repeated_subtrees_per_host(spark, any_scale):
    slogan = "<div><span>Fresh</span> every day</div>"
    quote = "<p>Often quoted</p>"
    host_rows = [
        (n, f"https://u@A.example:8{n}/", f"{slogan}<p>story {n}</p>{quote * (n < 10)}")
        for n in range(30)
    ]
    other_rows = [
        (30, "http://b.example/", slogan),
        (31, "http://b.example/2", f"{slogan}two"),
        (32, None, slogan),
    ]
    expected = [(n, f"story {n}") for n in range(30)]
    expected += [
        (30, "Fresh every day"),
        (31, "Fresh every day\ntwo"),
        (32, "Fresh every day"),
    ]
    assert_rows(
        extract_main_text(table(spark, host_rows + other_rows, PAGE_SCHEMA)).drop(
            "url"
        ),
        expected,
    )


def test_removes_templates_of_small_site_sections(spark, any_scale):
    rows = [
        (n, "//a.example", f"<p>story {n}</p><div>Desk {n // 3}</div>")
        for n in range(62)
    ]
    expected = [(n, f"story {n}" + "\nDesk 20" * (n >= 60)) for n in range(62)]
    assert_rows(
        extract_main_text(table(spark, rows, PAGE_SCHEMA)).drop("url"), expected
    )


def test_page_matches_only_template_subtrees_it_contains(spark):
    rows = [
        (n, "//a.example", f"<p>story {n}</p><div>Desk {n // 3}</div>")
        for n in range(60)
    ]
    templates = match_page_templates(
        *find_site_templates(Corpus.of(table(spark, rows, PAGE_SCHEMA)))
    )
    assert_rows(templates.selectExpr("size(template)"), [(1,)] * 60)


def test_keeps_article_repeated_with_different_ads_or_comments(spark):
    ad_cases = [
        (f"<div class=ad>offer {n}</div><p>plain</p>", "plain") for n in range(3)
    ]
    article_html = "<div><article>marked</article></div>"
    comment_cases = [
        (
            f"{article_html}<div class=comments><article>reply {n}</article></div>",
            "marked",
        )
        for n in range(3)
    ]
    cases = list(
        enumerate(
            [
                *ad_cases,
                *comment_cases,
                *((f"<p>story {n}", f"story {n}") for n in range(9)),
            ]
        )
    )
    pages = table(
        spark, [(n, "//a.example", html) for n, (html, _) in cases], PAGE_SCHEMA
    )
    assert_rows(
        extract_main_text(pages).drop("url"), [(n, text) for n, (_, text) in cases]
    )


def test_removes_article_content_only_if_on_nearly_every_page(spark):
    pages = [
        (
            n,
            "//a.example",
            f"<article><p>story {n}{'<p>Quoted' * (n < 7)}<p>Sign up</article>",
        )
        for n in range(10)
    ]
    expected = [(n, f"story {n}" + "\nQuoted" * (n < 7)) for n in range(10)]
    assert_rows(
        extract_main_text(table(spark, pages, PAGE_SCHEMA)).drop("url"), expected
    )


def test_extracts_text_from_edge_case_rows_and_duplicate_pages(spark):
    url = "http://a.example/"
    long_text = generate_text(100_000, 0)
    expected = [(1, url, "same")] * 5 + [
        (None, url, long_text),
        (2, None, ""),
        (3, "", ""),
    ]
    pages = [
        (page_id, url, f"<p>{text}</p>" if text else url and "")
        for page_id, url, text in expected
    ]
    assert_rows(
        extract_main_text(with_conflicting_columns(table(spark, pages, PAGE_SCHEMA))),
        expected,
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_job_extracts_articles_from_sample_data(spark):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = read_sample_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_rows(jobs.page_texts(spark, sample_folder("sf0.01")), expected)
