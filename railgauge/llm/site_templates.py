"""Extract the main text of web pages by removing site-wide boilerplate.

Every block subtree of every page is hashed, the hashes are counted per host, and subtrees that
recur across many of a host's pages are removed from each of them (Gibson, Punera and Tomkins, "The
volume and evolution of web page templates", 2005). Blocks outside the article are hashed twice, by
text and by position and structure, so menus and footers are detected even when their text differs
on every page. Only hashes are shuffled for counting.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, explode, when

from railgauge.llm.frames import materialize, unique_column_name
from railgauge.llm.html_tree import Page
from railgauge.llm.main_text import Extraction, Layout, extract
from railgauge.llm.urls import extract_host
from railgauge.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Minimum count and share of a host's distinct pages that must contain a template subtree.

    Authors also repeat content, so a subtree inside a marked article must be on nearly all pages.
    """

    min_pages: int = 3
    min_share: float = 0.5
    min_share_in_article: float = 0.9


def _hash_page(html: str | None) -> tuple[int, list[int]]:
    layout = Layout(Page(html or ""))
    text_digests = {block.digest for block in layout.blocks}
    return layout.identity(), sorted(text_digests.union(layout.shapes().values()))


def recurring_subtrees(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return each host's template as ``host, digest, pages, share``, from ``url`` and ``html``.

    A host's pages are deduplicated by article content, so a duplicated article is not mistaken for
    a template. Pages without a host are excluded.
    """

    @arrow_udf("content long, digests array<long>")
    def hash_pages(htmls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"content": pa.int64(), "digests": pa.list_(pa.int64())}
        )
        return pa.array([_hash_page(html.as_py()) for html in htmls], result_type)

    distinct_pages = materialize(
        pages.select(extract_host(col("url")).alias("host"), "html")
        .dropna()
        .select("host", hash_pages("html").alias("page"))
        .groupBy("host", "page.content")
        .agg(F.min("page.digests").alias("digests")),
        "subtrees",
    )
    hosts = (
        distinct_pages.groupBy("host")
        .count()
        .filter(col("count") >= thresholds.min_pages)
    )
    return (
        distinct_pages.select("host", explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= thresholds.min_pages)
        .join(broadcast_if_small(hosts), "host")
        .select("host", "digest", "pages", (col("pages") / col("count")).alias("share"))
        .filter(col("share") >= thresholds.min_share)
    )


def with_main_text(
    pages: DataFrame,
    thresholds: RecurrenceThresholds = RecurrenceThresholds(),
    by_markup: bool = True,
) -> DataFrame:
    """Add ``text``: the article extracted from the full ``html``, with one space between blocks.

    Removes scripts, styles and the host's template, whose size is reported in ``template_chars``.
    If ``by_markup`` is set, also removes anything still outside the article or marked as a menu,
    header, footer, sidebar, form, notice, advert or comment, reported in ``markup_chars``. All
    parts of a multi-part article are kept, regardless of size. Character references are decoded.

    Null or empty pages, and pages without an article, get empty text. Pages without a host have no
    template. All rows are preserved, including duplicates, and empty input gives empty output.
    Existing columns with the same names as the new ones are overwritten.

    A host's template has at most ``2 / min_share`` times as many blocks as its average page. Pages
    are shuffled only if the templates are too large to broadcast; adaptive query execution then
    splits the skewed hosts.
    """

    @arrow_udf("text string, template_chars long, markup_chars long")
    def clean_pages(
        htmls: pa.Array, page_digests: pa.Array, article_digests: pa.Array
    ) -> pa.Array:
        extractions = [
            extract(
                Page(html.as_py() or ""),
                *(set(x.as_py() or ()) for x in digests),
                by_markup,
            )
            for html, *digests in zip(htmls, page_digests, article_digests)
        ]
        field_types = pa.string(), pa.int64(), pa.int64()
        return pa.array(extractions, pa.struct(zip(Extraction._fields, field_types)))

    host_col, page_digests_col, article_digests_col = (
        unique_column_name(pages, s) for s in ("host", "anywhere", "in_article")
    )
    meets_article_threshold = col("share") >= thresholds.min_share_in_article
    templates = (
        recurring_subtrees(pages, thresholds)
        .groupBy(col("host").alias(host_col))
        .agg(
            collect_list("digest").alias(page_digests_col),
            collect_list(when(meets_article_threshold, col("digest"))).alias(
                article_digests_col
            ),
        )
    )
    cleaned = clean_pages("html", page_digests_col, article_digests_col)
    return (
        pages.withColumn(host_col, extract_host(col("url")))
        .join(broadcast_if_small(templates), host_col, "left")
        .withColumns({name: cleaned[name] for name in Extraction._fields})
        .drop(host_col, page_digests_col, article_digests_col)
    )
