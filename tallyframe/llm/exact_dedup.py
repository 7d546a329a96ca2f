"""Exact deduplication in stages: compare by length, then by prefix hash, then by full-text hash.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as an empty string.
Very long texts are compared in full and need a few times their size in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nvl,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tallyframe.llm.joins import bloom_inner_join, deduplicate_by_id, bloom_anti_join
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored

PREFIX_CHARS = 256

# Matches any run of whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalise_text(text: str) -> Column:
    """Normalise text for comparison by collapsing ASCII whitespace and replacing null with an empty string."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_SPACE_PATTERN, " ")


def mark_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Add `keep_id` (the minimum id among documents with equal text), `group_size` and the `kept` flag.

    The output has one row per id; rows with a null id are dropped.
    """
    docs = deduplicate_by_id(docs, key)
    return _add_duplicate_columns(
        docs.drop("keep_id", "group_size"),
        _find_duplicates(docs, key, text, prefix_chars),
        key,
    )


@stored
def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return each id with the `mark_exact_duplicates` columns, plus `text_sha256` for matching across datasets.

    The digest of the normalised text is computed in the first pass to avoid normalising the text again.
    """
    texts = deduplicate_by_id(
        docs.select(col(key).alias("id"), col(text).alias("text")), "id"
    )
    signatures = _compute_prefix_signatures(
        texts, prefix_chars, sha2("text", 256).alias("text_sha256")
    )
    marked = _add_duplicate_columns(
        signatures, _confirm_duplicates(texts, signatures.drop("text_sha256")), "id"
    )
    return marked.select(
        col("id").alias(key), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Deduplicate by text, keeping each group's row with the minimum id unchanged. Rows with a null id are dropped."""
    docs = deduplicate_by_id(docs, key)
    return bloom_anti_join(
        docs,
        _find_duplicates(docs, key, text, prefix_chars)
        .where(col(key) != col("keep_id"))
        .select(key),
        key,
    )


@stored
def _find_duplicates(
    docs: DataFrame, key: str, text: str, prefix_chars: int
) -> DataFrame:
    """Return `keep_id` and `group_size` for each document that has a duplicate."""
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    return _confirm_duplicates(
        texts, _compute_prefix_signatures(texts, prefix_chars)
    ).withColumnRenamed("id", key)


def _compute_prefix_signatures(
    texts: DataFrame, prefix_chars: int, *extra_cols: Column
) -> DataFrame:
    """Compute the byte `length`, the `prefix` hash and any `extra_cols` for each normalised text."""
    length = octet_length("text").alias("length")
    prefix_hash = xxhash64(substring("text", 1, prefix_chars))
    normalised = texts.select("id", normalise_text("text").alias("text"))
    return materialize(
        normalised.select("id", length, prefix_hash.alias("prefix"), *extra_cols)
    )


def _confirm_duplicates(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    same_length = _filter_duplicate_groups(signatures, ["length"]).select(
        signatures.columns
    )
    same_prefix = _filter_duplicate_groups(
        materialize(same_length), ["length", "prefix"]
    ).select("id")
    candidates = bloom_inner_join(texts, materialize(same_prefix), "id")
    digests = candidates.select(
        "id", unhex(sha2(normalise_text("text"), 256)).alias("digest")
    )
    return _filter_duplicate_groups(materialize(digests), ["digest"]).select(
        "id", "keep_id", "group_size"
    )


def _add_duplicate_columns(df: DataFrame, duplicates: DataFrame, key: str) -> DataFrame:
    defaults = {
        "keep_id": coalesce("keep_id", key),
        "group_size": nvl("group_size", lit(1)),
    }
    return (
        df.join(duplicates, key, "left")
        .withColumns(defaults)
        .withColumn("kept", col(key) == col("keep_id"))
    )


def _filter_duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with duplicate `keys`, adding each group's minimum id and size."""
    groups = df.groupBy(*keys).agg(
        F.min("id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.where(col("group_size") > 1))
    return skew_aware_join(df, duplicate_groups, keys, "group_size").where(
        col("group_size").isNotNull()
    )
