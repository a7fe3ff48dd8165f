"""Tests that extraction removes templates by frequency and other boilerplate by markup, preserving the article."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_only_output_columns_replaced,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillcast.llm import jobs, main_text
from tillcast.llm.page_outline import outline
from tillcast.session import create_local_frame

# All pages and hosts here are synthetic test data.
PAGES_SCHEMA = "page_id long, url string, html string"
TAGS = (
    "p div b a article main h1 nav li ul td tr form svg button script br html".split()
)
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&x ",
    "<![",
    "<!--",
    "<i class=ad>",
]


def get_visible_text(page: str) -> str:
    return " ".join(filter(None, outline(page)[0]))


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        jobs.page_texts(spark, sample_dir).drop("template_subtrees"), expected
    )


@pytest.mark.parametrize(
    "trust_markup, broadcast_limit", [(True, "10m"), (False, "-1")]
)
def test_removes_unmarked_templates_per_host(
    spark, settings, trust_markup, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows, expected = [], []

    def add_page(url: str | None, page: str | None, expected_text: str) -> None:
        expected.append((len(rows), expected_text))
        rows.append((len(rows), url, page))

    banner = "<div id={}><div>Our shop</div><div>Open daily</div></div>"
    tagline = "<p>Since 1901</p>"
    quote = generate_text(0)
    for n in range(1, 21):
        article = f"<div><h1>Day {n}</h1><p>{generate_text(n)}</p>{f'<p>{quote}</p>' * (n < 8)}{tagline}</div>"
        add_page(
            f"https://Big.test/{n}",
            banner.format(n) + article,
            f"Day {n} {generate_text(n)}" + f" {quote}" * (n < 8),
        )
    for url in ("https://small.test/", None, "no scheme"):
        add_page(url, banner + tagline, "Our shop Open daily Since 1901")
    for n in range(8):
        add_page(
            f"https://copies.test/{n}",
            f"<div><p>{quote}</p></div><div>End</div>",
            f"{quote} End",
        )
    for page in (None, "", banner):
        add_page("https://big.test/blank", page, "")
    pages_df = create_local_frame(spark, rows + rows[:2], PAGES_SCHEMA)
    result_df = main_text.extract_main_text(pages_df, trust_markup=trust_markup)
    assert_same_rows(result_df.select("page_id", "text"), expected + expected[:2])


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &#x4e2d;&nbsp;\n c<br>d</p><p>un<b>bro</b>ken",
            "a&b 中 c d unbroken",
        ),
        (
            "<title>t</title><style>p{}</style><script>s='</p>'</script><!-- c -->bare",
            "bare",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>kept</p><aside>s</aside><footer>f</footer>",
            "kept",
        ),
        (
            "<div class='cookieNotice'>n</div><p>a <span class=ad>buy</span> b</p><form>f</form>",
            "a b",
        ),
        (
            "<div>x</div><article><header><h1>T</h1></header><p>a<div id=comments>c</div></article>",
            "T a",
        ),
        (
            "<article><h1>T</h1>a</article><section><article>reply</article></section>",
            "T a",
        ),
        (
            "<form><div class='sidebar-layout'><main><p>a</p></main><div>s</div></div></form>",
            "a",
        ),
        (
            "<div class='has-sidebar'><p>a</p><p hidden>b</p><p style='display: none'>c</p></div>",
            "a",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><p>See <a>this</a> for more.",
            "See this for more.",
        ),
        (
            "<ul><li class=ad>buy<li>kept</ul><table><tr><td class=menu>m<td>cell</table>",
            "kept cell",
        ),
        ("<article><pre>x <span class=comment># why</span></pre></article>", "x # why"),
        ("</div></p>a<![odd]>b", "ab"),
    ],
)
def test_extracts_text_by_markup(page, text):
    assert get_visible_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert get_visible_text("<div>x" * 20_000) == " ".join("x" * 20_000)
    assert get_visible_text(f"<p>{generate_text(1, 100_000)}") == generate_text(
        1, 100_000
    )


@limits(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_malformed_html_has_valid_subtree_ranges(page):
    blocks, subtrees = outline(page)
    assert all(0 <= subtree.first < subtree.end <= len(blocks) for subtree in subtrees)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert (
        main_text.extract_main_text(
            create_local_frame(spark, [], PAGES_SCHEMA)
        ).collect()
        == []
    )
    pages_df = with_conflicting_columns(
        create_local_frame(spark, [(None, "http://a.test", "<p>x")], PAGES_SCHEMA),
        "text",
        "host",
        "page",
    )
    assert_only_output_columns_replaced(
        main_text.extract_main_text(pages_df), ["text"], ["host", "page"]
    )


def test_frequency_extraction_removes_all_section_menus_on_large_site(spark):
    rows = [
        (
            n,
            f"https://large.example/{n}",
            f"<div>Section {n % 80}</div><p>{generate_text(n)}</p>",
        )
        for n in range(400)
    ]
    pages_df = create_local_frame(spark, rows, "page_id long, url string, html string")
    result_df = main_text.extract_main_text(pages_df, trust_markup=False).select(
        "page_id", "text"
    )
    assert dict(result_df.collect()) == {n: generate_text(n) for n in range(400)}


def extract_by_frequency(
    spark, pages_by_host: dict[str, list[str]]
) -> dict[str, list[str]]:
    rows = [
        (n, f"https://{host}/{n}", page)
        for host, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    result_df = main_text.extract_main_text(
        create_local_frame(spark, rows, PAGES_SCHEMA), trust_markup=False
    )
    text_by_url = dict(result_df.select("url", "text").collect())
    return {
        host: [text_by_url[f"https://{host}/{n}"] for n in range(len(pages))]
        for host, pages in pages_by_host.items()
    }


def test_removes_boilerplate_with_varying_text_by_layout(spark):
    bodies = [generate_text(n, 3 if n < 4 else 200) for n in range(30)]

    def build_page(n: int) -> str:
        replies = "".join(
            f"<div><p>{generate_text(1000 * n + k + 500, 8)}</p></div>"
            for k in range(1 + n % 3)
        )
        article = f"<div><h1>Day {n}</h1><p>{bodies[n]}</p><ul><li>Fact {n}</ul></div>"
        return f"<div>{generate_text(100 + n, 20)}</div><div>{article}<div>{replies}</div></div><div>{generate_text(200 + n, 20)}</div>"

    actual = extract_by_frequency(
        spark, {"news.test": [build_page(n) for n in range(30)]}
    )
    assert actual == {
        "news.test": [f"Day {n} {body} Fact {n}" for n, body in enumerate(bodies)]
    }


def test_layout_based_removal_preserves_article_text(spark):
    layouts = {
        "lead.test": "<div><div><h1>{}</h1></div><div>{}</div><div>{}</div></div>",
        "untitled.test": "<div>{}</div><div>{}</div><div>{}</div>",
        "cells.test": "<table><tr><td><h1>{}</h1><td><div>{}</div><tr><td><div>{}</div></table>",
    }
    article_parts = [
        (f"Day {n}", generate_text(n, 20), generate_text(100 + n, 200))
        for n in range(20)
    ]
    pages_by_host = {
        host: [layout.format(*texts) for texts in article_parts]
        for host, layout in layouts.items()
    }
    # The first page has no ad, so the article takes the ad's position in the DOM.
    article = "<div><h1>{}</h1><div>{}</div><div>{}</div></div>"
    pages_by_host["moved.test"] = [
        f"<div>Offer {n}</div>" * (n > 0) + article.format(*texts)
        for n, texts in enumerate(article_parts)
    ]
    assert extract_by_frequency(spark, pages_by_host) == dict.fromkeys(
        pages_by_host, [" ".join(texts) for texts in article_parts]
    )


def test_frequency_extraction_matches_most_sample_articles(spark, larger_dir):
    pages_df = jobs.read_table(spark, larger_dir, "pages")
    rows = (
        main_text.extract_main_text(pages_df, trust_markup=False)
        .select("html", "text")
        .collect()
    )
    assert all(get_visible_text(page) in text for page, text in rows)
    assert sum(get_visible_text(page) == text for page, text in rows) >= 0.95 * len(
        rows
    )
