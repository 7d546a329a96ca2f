"""Split conversations of any length into segments: rows with a bounded number of turns.

Each segment has the conversation `id`, its turn offset `start`, its turn digests in `path`, and their text lengths in
bytes in `sizes`. `stem` is a prefix hash, shared by segments that are preceded by the same turns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyframe.operators.ordering import with_rows_before
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize

DIGEST_BYTES = 16
SEGMENT_KEYS = ["id", "start"]


def split_into_segments(
    turns: DataFrame, conversation_ids: DataFrame | None, segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return one segment per conversation shorter than `segment_turns`, and the segments of the rest (or None).

    `turns` must have `id`, `turn`, `role` and `text` columns, and `conversation_ids` may supply additional ids. Every
    segment has `segment_turns` turns except a conversation's last, which is shorter and may be empty.
    """
    serialized = concat_ws(":", length("role"), "role", "text")
    digest = substring(unhex(sha2(serialized, 256)), 1, DIGEST_BYTES).alias("digest")
    turn_struct = struct("turn", digest, octet_length("text").alias("size")).alias(
        "step"
    )
    hashed_turns = materialize(
        turns.dropna(subset="id").select(
            "id", turn_struct, monotonically_increasing_id().alias("serial")
        )
    )
    long_convs = (
        hashed_turns.groupBy("id")
        .agg(count("*").alias("n_turns"))
        .where(col("n_turns") >= segment_turns)
    )
    if long_convs.isEmpty():
        return _whole(hashed_turns, conversation_ids), None

    offsets = with_rows_before(long_convs, [col("id")], col("n_turns"))
    long_convs = materialize(offsets.withColumnRenamed("rows_before", "offset"))
    with_counts = skew_aware_join(hashed_turns, long_convs, ["id"], "n_turns")
    is_short = col("n_turns").isNull()
    short_segments = _whole(with_counts.where(is_short), conversation_ids).join(
        long_convs, "id", "left_anti"
    )
    return short_segments, _split_long_conversations(
        with_counts.where(~is_short), long_convs, segment_turns
    )


def _whole(hashed_turns: DataFrame, conversation_ids: DataFrame | None) -> DataFrame:
    if conversation_ids is not None:
        hashed_turns = hashed_turns.unionByName(
            conversation_ids.dropna(), allowMissingColumns=True
        )
    return _collect_segments(
        hashed_turns.withColumn("start", lit(0).cast("bigint"))
    ).withColumn("stem", lit(""))


def _split_long_conversations(
    hashed_turns: DataFrame, long_convs: DataFrame, segment_turns: int
) -> DataFrame:
    """Segment turns using range-partitioned numbering. The per-conversation window holds only two hashes per segment."""
    numbered = with_rows_before(hashed_turns, [col("id"), col("step"), col("serial")])
    with_positions = numbered.select(
        "id", "step", (col("rows_before") - col("offset")).alias("place")
    )
    with_sentinels = with_positions.unionByName(
        long_convs.select("id", col("n_turns").alias("place")), allowMissingColumns=True
    )
    segments = materialize(
        _collect_segments(
            with_sentinels.withColumn(
                "start", col("place") - col("place") % segment_turns
            )
        )
    )

    preceding_window = (
        Window.partitionBy("id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_cols = ("high", "low")
    hashes = segments.select(
        *SEGMENT_KEYS,
        *(xxhash64(lit(name), "start", "path").alias(name) for name in hash_cols)
    )
    prefix_hash = concat_ws(
        ":", *(bit_xor(name).over(preceding_window) for name in hash_cols)
    )
    return materialize(
        segments.join(
            hashes.select(*SEGMENT_KEYS, prefix_hash.alias("stem")), SEGMENT_KEYS
        )
    )


def _collect_segments(hashed_turns: DataFrame) -> DataFrame:
    grouped = hashed_turns.groupBy(SEGMENT_KEYS).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return grouped.select(
        *SEGMENT_KEYS,
        col("steps.digest").alias("path"),
        col("steps.size").alias("sizes")
    )
