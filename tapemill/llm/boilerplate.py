"""Line-level deduplication that removes boilerplate lines based on their per-host page frequency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.llm.expressions import (
    fingerprint,
    let,
    lines,
    strip_whitespace,
    total,
    unnest_doc,
    remove_positions,
    nest_doc,
)
from tapemill.llm.storage import (
    materialize_lookup_table,
    hint_shuffle_join,
    materialize,
    materialize_result,
)

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    spare_first: Column | None = None,
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and add an ``n_dropped_lines`` column.

    A line is boilerplate if the fraction of the host's pages containing it is strictly greater than ``ratio`` and it
    appears on at least ``min_pages`` pages, which protects the content of small sites. It is then removed from every
    page of that host. Lines are compared after trimming whitespace, and blank lines are always kept.

    Rows with the same host and text count as one page, so repeated crawls do not make a page boilerplate. Every row
    is returned, even if all its lines are removed. Rows without a host are unchanged, and null text stays null.

    Near-duplicate articles also produce frequent lines. A template surrounds other content, so if fewer than
    ``min_pages`` of the pages containing a line retain most of their text, the line is more likely duplicated body
    text. If ``spare_first`` is given, such a line is kept only on the first page ordered by that column (nulls last,
    ties broken by fingerprint).
    """
    order_columns = (
        {}
        if spare_first is None
        else {"order": F.struct(spare_first.isNull(), spare_first)}
    )
    nested_docs = nest_doc(
        docs, host=host, page=fingerprint(F.col("text"), host), **order_columns
    )
    dropped_lines = materialize_result(
        docs.sparkSession,
        "dropped-lines",
        lambda: _find_boilerplate_positions(nested_docs, ratio, min_pages),
    )
    text = F.col("doc.text")
    positions = F.col("positions")
    return unnest_doc(
        nested_docs.join(hint_shuffle_join(dropped_lines), "page", "left"),
        text=F.when(positions.isNull(), text).otherwise(
            F.array_join(remove_positions(lines(text), positions), "\n")
        ),
        n_dropped_lines=F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
    )


def _find_boilerplate_positions(
    nested_docs: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate line positions of each affected page. Line hashes are shuffled instead of text."""
    spark = nested_docs.sparkSession
    docs_with_host = nested_docs.filter(F.col("host").isNotNull())
    line_hashes = F.transform(lines(F.col("doc.text")), _line_hash).alias("lines")
    if keep_first := "order" in nested_docs.columns:
        line_sizes = F.transform(
            lines(F.col("doc.text")), lambda line: F.octet_length(line)
        ).alias("sizes")
        docs_with_sizes = docs_with_host.select(
            "page", "host", "order", line_hashes, line_sizes
        )
        first_aggs = (F.first(name).alias(name) for name in ("host", "lines", "sizes"))
        pages = materialize(
            docs_with_sizes.groupBy("page").agg(
                F.min("order").alias("order"), *first_aggs
            ),
            "page-lines",
        )
    else:
        pages = materialize(
            docs_with_host.select("page", "host", line_hashes).dropDuplicates(["page"]),
            "page-lines",
        )
    host_page_counts = materialize_lookup_table(
        spark,
        "hosts",
        lambda: pages.groupBy("host").agg(F.count("*").alias("host_pages")),
    )
    frequent_lines = (
        pages.select(
            "host", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
        .join(host_page_counts, "host")
        .filter(F.col("line_pages") / F.col("host_pages") > ratio)
        .select("host", "line")
    )
    boilerplate = materialize_lookup_table(spark, "boilerplate", lambda: frequent_lines)
    if keep_first:
        dropped_lines = _exclude_first_occurrences(pages, boilerplate, min_pages)
    else:
        page_lines = pages.select(
            "page", "host", F.posexplode("lines").alias("position", "line")
        )
        dropped_lines = page_lines.join(boilerplate, ["host", "line"], "left_semi")
    return dropped_lines.groupBy("page").agg(
        F.collect_list("position").alias("positions")
    )


def _exclude_first_occurrences(
    pages: DataFrame, boilerplate: DataFrame, min_pages: int
) -> DataFrame:
    """Return the ``page`` and ``position`` of each line to drop, keeping duplicated body text on its first page."""
    page_lines = (
        pages.withColumn("page_size", total(F.col("sizes")))
        .select(
            "page",
            "host",
            "order",
            "page_size",
            F.posexplode(F.arrays_zip("lines", "sizes")),
        )
        .selectExpr(
            "page",
            "host",
            "order",
            "page_size",
            "pos AS position",
            "col.lines AS line",
            "col.sizes AS size",
        )
    )
    is_mostly_content = 2 * F.sum("size").over(Window.partitionBy("page")) < F.col(
        "page_size"
    )
    occurrences = materialize(
        page_lines.join(boilerplate, ["host", "line"], "left_semi").withColumn(
            "frames", is_mostly_content
        ),
        "held-lines",
    )
    first_body_lines = (
        occurrences.groupBy("host", "line")
        .agg(
            F.expr("count(DISTINCT IF(frames, page, NULL)) AS framed"),
            F.expr("min(struct(order, page)) AS first"),
        )
        .filter(F.col("framed") < min_pages)
        .select("first.page", "line")
    )
    return occurrences.join(
        materialize_lookup_table(
            pages.sparkSession, "spared-lines", lambda: first_body_lines
        ),
        ["page", "line"],
        "left_anti",
    )


def _line_hash(line: Column) -> Column:
    return let(
        strip_whitespace(line),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )
