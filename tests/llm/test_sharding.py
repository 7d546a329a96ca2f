"""Tests for sharding against a sequential implementation of consistent hashing with bounded loads."""

import math
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from tallyframe.llm.jobs import document_shards
from tallyframe.llm.sharding import assign_shards, ring, write_shards
from tests.builders import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    sample_texts,
    with_conflicting_columns,
)


def ids(spark, n_rows):
    return spark.range(n_rows).withColumnRenamed("id", "doc_id")


@pytest.mark.parametrize("slack", [0, 0.1])
def test_shard_assignment_matches_sequential_consistent_hashing(spark, slack):
    ids_df = ids(spark, 1003)
    ring_nodes = values(ring(spark, 7, 3))
    capacities = [
        math.ceil(1.1 * 1003 / 7) if slack else 143 + (shard < 2) for shard in range(7)
    ]
    loads, expected = Counter(), []
    for position, doc_id in values(
        ids_df.select(xxhash64("doc_id").alias("position"), "doc_id")
    ):
        start_index = bisect_left(ring_nodes, (position,))
        shard = next(
            owner
            for _, owner in ring_nodes[start_index:] + ring_nodes
            if loads[owner] < capacities[owner]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert values(assign_shards(ids_df, 7, slack, virtual_nodes=3)) == sorted(expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        values(assign_shards(ids(spark, 20_000), n_shards), "doc_id", "shard")
        for n_shards in (40, 41)
    )
    assert sum(old != new for old, new in zip(before, after)) < 0.08 * 20_000


def test_sample_shard_sizes_differ_by_at_most_one_row(spark, sample_tables):
    rows = document_shards(spark, sample_tables).collect()
    texts = sample_texts(sample_tables)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert all(
        slots in (list(range(len(rows) // 40)), list(range(len(rows) // 40 + 1)))
        for slots in slots_by_shard
    )


def test_writes_edge_case_rows_to_assigned_shards(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "x" * 2_000_000), (2, ""), (None, "nameless")]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "slot"), 5
    )
    assert values(sharded_df, "shard", "slot") == [(0, 0), (1, 0), (2, 0)]
    assert conflicting_columns_preserved(sharded_df)
    written_df = write_shards(
        sharded_df.select("doc_id", "text", "shard", "slot"), str(tmp_path)
    )
    assert values(written_df, "doc_id", "text") == rows[:3]
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert assign_shards(documents(spark, []), 5).collect() == []
