"""Extract the main text of web pages by removing each site's template (boilerplate).

Every DOM subtree is hashed, pages are counted per host and hash, and frequent subtrees are removed.
Adverts, teasers and reader comments vary between pages, so each container also gets a structural hash that
ignores its text (``frame``), and is removed if that hash appears alongside the main content on most pages.
Frequency counts cannot detect the template of a host with few pages, so markup hints are used as well.

Only hashes are shuffled for the count. Pages are parsed again to extract their text, which is cheaper
than materializing the parsed pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_union,
    col,
    collect_list,
    count,
    exists,
    explode,
    size,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.columns import (
    map_values,
    unwrap_row,
    sanitise_text,
    with_struct_fields,
)
from tillcast.llm.page_outline import outline
from tillcast.llm.url_filter import extract_host
from tillcast.operators.partitioning import join_dimension
from tillcast.sources.warehouse import materialize

_SUBTREE_SCHEMA = "struct<digest: long, is_prose: boolean, first: int, end: int, frame: long, is_aside: boolean>"
_OUTLINE_SCHEMA = f"blocks array<string>, subtrees array<{_SUBTREE_SCHEMA}>"


def site_templates(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    min_pages: int = 3,
    box_share: float = 0.005,
    prose_share: float = 0.5,
    trust_markup: bool = True,
) -> DataFrame:
    """Return one row per ``host`` with the digests of its recurring subtrees: ``common`` and ``ubiquitous``.

    A subtree is common if it appears on at least ``min_pages`` pages and ``box_share`` of the host's pages.
    That marks a non-prose container as boilerplate; the threshold is low because each section of a large
    site has its own menus. Articles quote each other, so possible article text must be ubiquitous, appearing
    on ``prose_share`` of the pages plus ``min_pages``. The same threshold applies to structural hashes,
    which are counted only where they appear alongside the main content.

    Pages are deduplicated by text, so a republished article is not mistaken for boilerplate. Pages without
    a host are ignored. Regardless of host size, each array holds at most 1 / ``box_share`` times as many
    digests as the host's average page.
    """
    aside_hashes = F.filter("subtrees", lambda subtree: subtree["is_aside"])["frame"]
    digests = array_union("subtrees.digest", aside_hashes)
    pages_with_host = pages.select(
        extract_host(url).alias("host"), col(html).alias("html")
    ).filter("host <> ''")
    distinct_pages = materialize(
        with_struct_fields(pages_with_host, _parse_outline("html", trust_markup))
        .select("host", xxhash64("blocks").alias("content"), digests.alias("digests"))
        .groupBy("host", "content")
        .agg(F.min("digests").alias("digests")),
        "page_subtrees",
    )
    recurring_digests = (
        distinct_pages.select("host", explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    host_counts = materialize(
        distinct_pages.groupBy("host").agg(count("*").alias("host_pages")), "hosts"
    )
    is_ubiquitous = col("pages") >= min_pages + prose_share * col("host_pages")
    return (
        join_dimension(recurring_digests, host_counts, "host")
        .filter(col("pages") >= box_share * col("host_pages"))
        .groupBy("host")
        .agg(
            collect_list("digest").alias("common"),
            collect_list(when(is_ubiquitous, col("digest"))).alias("ubiquitous"),
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
    trust_markup: bool = True,
) -> DataFrame:
    """Add ``text`` (the main text of the full page) and ``template_subtrees`` (the number of subtrees removed).

    ``templates`` must come from :func:`site_templates` with the same ``trust_markup``; by default they are
    computed from ``pages``. Without ``trust_markup``, only the template and invisible content are removed.
    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Null or
    empty HTML gives an empty string, and malformed HTML is parsed leniently. A page without a host has no
    template. Duplicates are preserved; empty input gives empty output.
    """
    if templates is None:
        templates = materialize(
            site_templates(pages, url, html, trust_markup=trust_markup),
            "site_templates",
        )
    parsed = pages.select(
        struct("*").alias("page"),
        extract_host(url).alias("host"),
        _parse_outline(html, trust_markup).alias("outline"),
    )

    def is_template(subtree: Column) -> Column:
        template_digests = when(subtree["is_prose"], col("ubiquitous")).otherwise(
            col("common")
        )
        return array_contains("ubiquitous", subtree["frame"]) | array_contains(
            template_digests, subtree["digest"]
        )

    def is_content_block(_: Column, position: Column) -> Column:
        return ~exists(
            "deleted",
            lambda subtree: (subtree["first"] <= position)
            & (position < subtree["end"]),
        )

    joined = join_dimension(parsed, templates, "host", "left").withColumn(
        "deleted", F.filter("outline.subtrees", is_template)
    )
    text = array_join(F.filter("outline.blocks", is_content_block), " ")
    return unwrap_row(
        joined, "page", text.alias("text"), size("deleted").alias("template_subtrees")
    )


def _parse_outline(html: str, trust_markup: bool) -> Column:
    def parse_page(page: str) -> tuple:
        return outline(page, trust_markup)

    return map_values(parse_page, _OUTLINE_SCHEMA, sanitise_text(html))
