"""Boilerplate removal based on per-site line frequency."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tallyframe.llm.html_text import trimmed
from tallyframe.llm.joins import deduplicate_by_id, split_by_bloom_filter
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored


def extract_host(url: str) -> Column:
    """Extract the lowercase host from a URL, excluding user info and port; null if there is no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    key: str = "page_id",
    host: str = "host",
    text: str = "text",
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, so small sites do not lose all their content. Lines are
    trimmed for comparison and counted once per page. Blank lines and all lines of pages with a null host are kept.
    Adds `n_lines` and `n_dropped`. Null text becomes empty with zero lines, but counts towards its host's page total.
    Rows are deduplicated by id, and rows with a null id are dropped. Long texts are not truncated and need a few times
    their size in memory.
    """
    pages = deduplicate_by_id(pages, key)
    lines = when(col(text) != "", split(text, "\n")).otherwise(array()).alias("lines")
    hashed = pages.where(col(host).isNotNull()).select(
        col(key).alias("id"), col(host).alias("host"), lines
    )
    hashed = materialize(
        hashed.select(
            "id", xxhash64("host").alias("site"), _line_hashes().alias("hashes")
        )
    )
    boilerplate = _find_boilerplate_lines(hashed, max_ratio, min_pages)

    exploded = hashed.select(
        "id", "site", posexplode("hashes").alias("number", "line")
    ).dropna()
    candidates = skew_aware_join(
        split_by_bloom_filter(exploded, boilerplate, "line")[0],
        boilerplate,
        ["site", "line"],
        "n_pages",
    )
    dropped = (
        candidates.where(col("n_pages").isNotNull())
        .groupBy("id")
        .agg(collect_list("number").alias("dropped"))
    )

    other_cols = [pages[f"`{name}`"] for name in pages.drop(text).columns]
    joined = pages.select(
        col(key).alias("id"), F.struct(*other_cols).alias("page"), lines
    ).join(dropped, "id", "left")
    content_indices = array_except(
        transform("lines", lambda _, index: index), coalesce("dropped", array())
    )
    output_cols = {
        text: array_join(
            transform(content_indices, lambda index: col("lines")[index]), "\n"
        ),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": size(coalesce("dropped", array())).cast("bigint"),
    }
    page = reduce(
        lambda struct, field: struct.withField(*field), output_cols.items(), col("page")
    )
    return joined.select(page.alias("page")).select("page.*")


def _line_hashes() -> Column:
    """Hash each trimmed line together with its host; null for blank lines."""
    return transform(
        transform("lines", trimmed),
        lambda line: when(line != "", xxhash64("host", line)),
    )


@stored
def _find_boilerplate_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_counts = materialize(
        hashed.groupBy("site").agg(count("*").alias("site_pages"))
    )
    distinct_page_lines = hashed.select(
        "site", explode(array_distinct(array_compact("hashes"))).alias("line")
    )
    line_counts = distinct_page_lines.groupBy("site", "line").agg(
        count("*").alias("n_pages")
    )
    joined = skew_aware_join(
        line_counts.where(col("n_pages") >= min_pages),
        site_counts,
        ["site"],
        "site_pages",
    )
    return joined.where(col("n_pages") / col("site_pages") > max_ratio).drop(
        "site_pages"
    )
