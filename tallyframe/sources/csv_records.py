"""Reassemble CSV records with multiline quoted fields, regardless of input split boundaries.

Whether a line ends inside a quoted field depends only on its text and on whether it started inside one. Each line
therefore preserves, toggles or resets the quote state, as does each split. A prefix scan over per-split summaries gives
each split's initial state, and a second scan within each split finds the record boundaries. No task needs a whole file.

After a reset, the quote state no longer depends on the split's initial state. Records after a reset are therefore
merged as they are read, and only the remaining lines are shuffled for the two scans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tallyframe.functions.csv_text import ends_in_quotes
from tallyframe.workspace import materialize, stored

MAX_RECORD_BYTES = 16 << 20

_SPLIT = ["file_id", "split_start"]
_LINE = [*_SPLIT, "line_id", "line_text"]
_AFTER_LINE_END = r"(?<=\n|\r(?!\n))(?!\z)"


def numbered_lines(text: DataFrame) -> DataFrame:
    """Split LF-delimited `line_text` into lines that keep their LF, CRLF or CR terminator, and add a `line_id`."""
    line = concat("line_text", lit("\n"))
    has_bare_cr = replace(line, lit("\r\n")).contains("\r")
    lines = explode(
        when(has_bare_cr, split(line, _AFTER_LINE_END)).otherwise(array(line))
    )
    return text.withColumn("line_text", lines).withColumn(
        "line_id", monotonically_increasing_id()
    )


def merge_multiline_records(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per record, with the concatenated text of its lines and the IDs of its first line.

    `lines` is the output of `numbered_lines`, including `file_id` and `split_start`, and is scanned once. A quote
    that is never closed, or not closed within `max_record_bytes`, is treated as malformed. The affected lines are
    left unmerged so that each can still be accepted or rejected individually.
    """
    output_schema = lines.select(*_LINE, lit(True).alias("is_record")).schema
    merge_fn = partial(_merge_within_batches, max_record_bytes=max_record_bytes)
    merged = materialize(
        _with_quote_transitions(lines.select(_LINE)).mapInArrow(merge_fn, output_schema)
    )
    unresolved = merged.where(~col("is_record")).select(_LINE)
    return (
        merged.where("is_record")
        .select(_LINE)
        .union(_merge_by_prefix_scan(unresolved, max_record_bytes))
    )


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge lines that form a valid record regardless of their split's initial quote state.

    Merged rows are flagged with `is_record`, and other lines pass through. These records start and end outside
    quotes, so removing them does not affect how the remaining lines are parsed.
    """
    prev_closed_key = None
    for batch in filter(len, batches):
        ids, opens, stays = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("line_id", "opens", "stays")
        )
        same_split = [
            pc.equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
            for name in _SPLIT
        ]
        follows_prev_batch = prev_closed_key == (
            *(batch[name][0].as_py() for name in _SPLIT),
            ids[0] - 1,
        )
        contiguous = np.r_[
            follows_prev_batch, np.all([np.diff(ids) == 1, *same_split], axis=0)
        ]
        ends_closed = _ends_outside_quotes(opens, stays, contiguous)
        prev_closed_key = (
            (*(batch[name][-1].as_py() for name in _SPLIT), ids[-1])
            if ends_closed[-1]
            else None
        )

        prev_closed = np.r_[True, ends_closed[:-1]]
        is_start = prev_closed | ~contiguous
        starts = np.flatnonzero(is_start)
        n_lines = np.diff(starts, append=len(batch))
        n_bytes = np.add.reduceat(
            pc.binary_length(batch["line_text"]).to_numpy(), starts, dtype=np.int64
        )
        valid = (
            (prev_closed & contiguous)[starts]
            & ends_closed[starts + n_lines - 1]
            & (n_bytes <= max_record_bytes)
        )
        in_record = np.repeat(valid, n_lines)

        offsets = np.flatnonzero(is_start | ~in_record)
        text = batch["line_text"]
        line_groups = pa.ListArray.from_arrays(
            np.r_[offsets, len(batch)].astype(np.int32), text
        )
        result = batch.select([*_SPLIT, "line_id"]).take(offsets)
        result = result.append_column(
            "line_text", pc.binary_join(line_groups, pa.scalar("", text.type))
        )
        yield result.append_column("is_record", pa.array(in_record[offsets]))


def _ends_outside_quotes(
    opens: np.ndarray, stays: np.ndarray, contiguous: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines that are guaranteed to end outside quotes.

    A `contiguous` line inherits the previous line's final quote state, or starts outside quotes if it is the first
    line. The initial state of any other line is unknown.
    """
    positions = np.arange(1, len(opens) + 1)
    resets = opens == stays
    last_reset, last_gap = (
        np.maximum.accumulate(positions * mask) for mask in (resets, ~contiguous)
    )
    is_odd = np.logical_xor.accumulate(opens & ~stays)
    at_last_reset = np.r_[False, opens != is_odd][last_reset]
    return (last_reset >= last_gap) & (at_last_reset == is_odd)


@stored
def _merge_by_prefix_scan(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Merge materialized lines into records, using one scan across each file's splits and one within each split."""
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    scanned = _scan_quote_state(
        _quote_transitions_by_split(lines), file_window, lit(False)
    )
    is_plain = ~col("begins_open") & ~col("has_opening")
    splits = materialize(
        scanned.select(
            *_SPLIT, col("begins_open").alias("carried"), is_plain.alias("is_plain")
        )
    )
    lines_with_state = lines.join(splits, _SPLIT)

    fragments = materialize(_pieces(lines_with_state.where(~col("is_plain"))))
    is_partial = col("is_rest") | col("ends_open")
    within_limit = col("n_bytes") <= max_record_bytes
    merged = _merge_across_splits(fragments.where(is_partial), max_record_bytes)
    records = (
        fragments.where(~is_partial)
        .select(*_LINE, within_limit.alias("is_sound"))
        .unionByName(merged)
    )
    parts = when(col("is_sound"), array("line_text")).otherwise(
        split("line_text", _AFTER_LINE_END)
    )
    exploded = records.select(
        *_SPLIT, "line_id", posexplode(parts).alias("number", "line_text")
    )
    numbered = exploded.withColumn("line_id", col("line_id") + col("number"))
    return (
        lines_with_state.where("is_plain").select(_LINE).union(numbered.select(_LINE))
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside them (`opens`) or inside them (`stays`)."""
    text = col("line_text")
    return lines.withColumns(
        {
            "opens": ends_in_quotes(text),
            "stays": ends_in_quotes(text, began_in_quotes=True),
        }
    )


def _toggles_quote_state() -> Column:
    return col("opens") & ~col("stays")


def _resets_quote_state() -> Column:
    return col("opens") == col("stays")


def _quote_transitions_by_split(lines: DataFrame) -> DataFrame:
    """Compute `opens` and `stays` for each split from its last reset and the parity of the toggles after it."""
    aggs = (
        F.max(when(_resets_quote_state(), struct("line_id", "opens"))).alias("reset"),
        collect_list(when(_toggles_quote_state(), col("line_id"))).alias("flips"),
        bool_or("opens").alias("has_opening"),
    )
    reset = col("reset")
    is_odd = (
        size(
            F.filter(
                "flips", lambda line_id: reset.isNull() | (line_id > reset["line_id"])
            )
        )
        % 2
        == 1
    )
    opens, stays = (
        coalesce(reset["opens"], lit(initial_state)) != is_odd
        for initial_state in (False, True)
    )
    return (
        _with_quote_transitions(lines)
        .groupBy(_SPLIT)
        .agg(*aggs)
        .withColumns({"opens": opens, "stays": stays})
    )


def _scan_quote_state(
    df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `begins_open` and `ends_open` to lines or splits, starting each window partition from `initial_state`."""
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_parity = df.withColumn(
        "is_odd", count_if(_toggles_quote_state()).over(cumulative) % 2 == 1
    )
    is_odd = col("is_odd")
    at_last_reset = last(
        when(_resets_quote_state(), col("opens") != is_odd), ignorenulls=True
    ).over(cumulative)
    with_end_state = with_parity.withColumn(
        "ends_open", coalesce(at_last_reset, initial_state) != is_odd
    )
    return with_end_state.withColumn(
        "begins_open", coalesce(lag("ends_open").over(window), initial_state)
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Group lines into one fragment per split and record. `is_rest` marks a continuation from an earlier split."""
    split_window = Window.partitionBy(_SPLIT).orderBy("line_id")
    scanned = _scan_quote_state(
        _with_quote_transitions(lines), split_window, col("carried")
    )
    numbered = scanned.withColumn(
        "record", count_if(~col("begins_open")).over(split_window)
    )
    fragments = numbered.groupBy(*_SPLIT, "record").agg(
        F.min("line_id").alias("line_id"),
        _concat_lines("line_id"),
        bool_and("ends_open").alias("ends_open"),
    )
    n_bytes = octet_length("line_text").alias("n_bytes")
    return fragments.select(
        *_LINE, n_bytes, "ends_open", (col("record") == 0).alias("is_rest")
    )


def _merge_across_splits(fragments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Merge fragments at split boundaries if they form a valid record. Validation uses metadata, not the text."""
    file_window = Window.partitionBy("file_id").orderBy("split_start", "line_id")
    numbered = fragments.withColumn(
        "record", count_if(~col("is_rest")).over(file_window)
    )
    record_window = Window.partitionBy("file_id", "record")
    is_valid = ~bool_and("ends_open").over(record_window) & (
        F.sum("n_bytes").over(record_window) <= max_record_bytes
    )
    fragment_key = struct("split_start", "line_id")
    group_key = when(is_valid, F.min(fragment_key).over(record_window)).otherwise(
        fragment_key
    )
    groups = numbered.select(
        "line_id", is_valid.alias("is_sound"), group_key.alias("first")
    )
    records = (
        fragments.join(groups, "line_id")
        .groupBy("file_id", "first", "is_sound")
        .agg(_concat_lines("split_start"))
    )
    return records.select("file_id", "first.*", "line_text", "is_sound")


def _concat_lines(order_by: str) -> Column:
    sorted_lines = sort_array(collect_list(struct(order_by, "line_text")))
    return array_join(sorted_lines["line_text"], "").alias("line_text")
