"""Tests for the prefix trie against brute-force prefix enumeration. All chat turns are synthetic test data."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tallyframe.llm.prefix_trie import build_prefix_trie
from tallyframe.llm.segments import split_into_segments
from tests.builders import values
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
        )
    )


def to_turn_rows(conversations):
    return [
        (conv_id, 10 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        saved_bytes = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        counts = (
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree).difference(parents)),
            saved_bytes,
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


@pytest.mark.parametrize("shard_turns", [1, 23, 8_192])
def test_trie_matches_brute_force_across_shard_sizes(spark, shard_turns):
    rng = random.Random(0)
    messages = [("user", "hi"), ("bot", "hi"), ("bot", "grüß dich"), ("", "")]
    conversations = {
        conv_id: rng.choices(messages, [6, 3, 1, 1], k=rng.randrange(7))
        for conv_id in range(-20, 280)
    }
    conversations |= dict.fromkeys(range(1, 280, 3), messages[:3])
    turns_df = make_turns_df(
        spark, rng.sample(rows := to_turn_rows(conversations), len(rows))
    )
    trie = build_prefix_trie(
        turns_df, spark.range(-20, 280).toDF("conv_id"), shard_turns
    )
    assert values(trie.with_end_digests()) == brute_force(conversations)
    member_lists = values(trie.ends, "members")
    assert (
        sorted(sum(member_lists, [])) == sorted(conversations)
        and max(map(len, member_lists)) <= shard_turns
    )


@pytest.mark.parametrize(("shard_turns", "segment_turns"), [(50, 1), (7, 3)])
def test_trie_matches_brute_force_across_segment_sizes(
    spark, shard_turns, segment_turns
):
    rng = random.Random(1)
    messages = [("user", "hi"), ("bot", "grüß dich"), ("", "")]
    conversations = {0: []}
    for conv_id in rng.sample(range(1, 120), 119):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(25)]
        conversations[conv_id] = prefix + rng.choices(messages, k=rng.randrange(5))
    assert max(map(len, conversations.values())) > 9
    turns_df = make_turns_df(
        spark, rng.sample(rows := to_turn_rows(conversations), len(rows))
    )
    trie = build_prefix_trie(
        turns_df, spark.range(120).toDF("conv_id"), shard_turns, segment_turns
    )
    assert values(trie.with_end_digests()) == brute_force(conversations)


def test_skewed_conversation_of_duplicate_rows_is_split_into_bounded_segments(spark):
    turns_df = spark.range(3_004).selectExpr(
        "greatest(id, 2999) AS id", "NULL::int AS turn", "'' AS role", "'hi' AS text"
    )
    unsplit_df, segments_df = split_into_segments(turns_df, None, 100)
    assert sorted(row.id for row in unsplit_df.collect()) == [
        3_000,
        3_001,
        3_002,
        3_003,
    ]
    segments = segments_df.orderBy("start").collect()
    assert [(row.start, len(row.path)) for row in segments] == [
        *((n, 100) for n in range(0, 3_000, 100)),
        (3_000, 0),
    ]
    assert len({row.stem for row in segments}) == len(segments)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 5, "ab", "c"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", "bc"),
        (None, 0, "x", "y"),
    ]
    rows += [
        (3, 0, "u", long_text),
        (3, 0, "u", long_text),
        (4, 0, "u", long_text),
        (5, 0, "u", f"{long_text}."),
    ]
    rows += [
        (6, 0, "u", "one"),
        (6, 0, "u", "two"),
        (7, 3, "u", "two"),
        (7, 3, "u", "one"),
    ]
    expected = {
        1: [("", ""), ("ab", "c")],
        2: [("", ""), ("a", "bc")],
        3: [("u", long_text)] * 2,
        4: [("u", long_text)],
    }
    expected |= {
        5: [("u", f"{long_text}.")],
        **dict.fromkeys([6, 7], [("u", "one"), ("u", "two")]),
    }
    trie = build_prefix_trie(
        with_conflicting_columns(make_turns_df(spark, rows), "depth", "path", "shard")
    )
    assert values(trie.with_end_digests()) == brute_force(expected)


def test_handles_long_conversations_with_string_ids(spark):
    turns_df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS conv_id", "id AS turn", "'user' AS role"
    )
    nodes_df = build_prefix_trie(
        turns_df.selectExpr("*", "if(turn = 39999, 'bye', 'hi') AS text")
    ).nodes
    assert nodes_df.count() == 20_002
    assert values(nodes_df.where("depth = 0")) == [("a", 0, None, 2, 1, 2, 2 * 19_999)]


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_prefix_trie(make_turns_df(spark, [])).with_end_digests().collect() == []
    )
