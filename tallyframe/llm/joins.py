"""Key-based joins that avoid shuffling large text columns."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    max_by,
    pmod,
    shiftright,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tallyframe.workspace import materialize

# The Bloom filter is built from Spark's 4 KiB bitmaps and is capped at 32 MiB.
_BITMAP_BITS = 32_768
_MAX_BITMAPS = 8_192
_BITS_PER_KEY = 64


def unused_name(purpose: str) -> str:
    """Return a unique name for a temporary column."""
    return f"{purpose}_{uuid4().hex}"


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null `key` and deduplicate the rest, keeping the row whose JSON sorts last for each key."""
    non_null_df = df.where(col(key).isNotNull())
    duplicate_keys = (
        non_null_df.groupBy(col(key).alias("id"))
        .count()
        .where(col("count") > 1)
        .select(col("id").alias(key))
    )
    if duplicate_keys.isEmpty():
        return non_null_df
    duplicate_keys = materialize(duplicate_keys)
    duplicates = bloom_inner_join(non_null_df, duplicate_keys, key).select(
        col(key).alias("id"), struct("*").alias("row")
    )
    deduped_df = (
        duplicates.groupBy("id")
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return bloom_anti_join(non_null_df, duplicate_keys, key).union(deduped_df)


def bloom_inner_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join `df` with the materialized `lookup_df`, using a Bloom filter to shuffle only likely matches."""
    return split_by_bloom_filter(df, lookup_df, key)[0].join(lookup_df, key)


def bloom_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in the materialized `lookup_df`. Most of them bypass the shuffle."""
    candidates, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    lookup_key = unused_name("listed")
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    joined_df = candidates.join(
        lookup_df.select(col(key).alias(lookup_key)),
        col(key) == col(lookup_key),
        "left",
    )
    return unmatched_df.union(
        joined_df.where(col(lookup_key).isNull()).drop(lookup_key)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `lookup_df` and rows whose key definitely is not.

    The lookup keys are hashed into a bitmap of bounded size. A very large key set only raises the false positive rate.
    """
    # Cast first, because equal keys only have equal hashes if their types match.
    lookup_df = lookup_df.select(
        col(key).try_cast(df.select(key).schema[0].dataType).alias(key)
    )
    n_bitmaps = min(_MAX_BITMAPS, 1 + lookup_df.count() * _BITS_PER_KEY // _BITMAP_BITS)
    bitmap_index = pmod(shiftright(xxhash64(key), 32), n_bitmaps)
    bit_index = pmod(xxhash64(key), _BITMAP_BITS).cast("int")
    index_col = unused_name("number")
    bitmap_col = unused_name("bitmap")
    bitmaps = lookup_df.groupBy(bitmap_index.alias(index_col)).agg(
        bitmap_construct_agg(bit_index).alias(bitmap_col)
    )
    probed_df = df.join(broadcast(bitmaps), bitmap_index == col(index_col), "left")
    byte = conv(
        F.hex(substring(bitmap_col, shiftright(bit_index, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = getbit(byte, bit_index % 8).eqNullSafe(1)
    return probed_df.where(is_set).drop(index_col, bitmap_col), probed_df.where(
        ~is_set
    ).drop(index_col, bitmap_col)
