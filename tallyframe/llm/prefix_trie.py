"""Prefix trie over conversation turns, built by intersecting vertical bitmaps.

Conversations are sorted by their turns and split into equal-sized shards, so a common prefix or a large number of
duplicates simply spans several shards. Each shard maps every (position, turn) pair to a bitset of conversations and is
traversed depth first. Only nodes on a shard boundary are then incomplete, and their partial aggregates are summed.

Very long conversations are split into segments. Segments with the same prefix form a separate subtrie, whose root is
a placeholder for the node at the end of that prefix and propagates its aggregates to that node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    size,
)

from tallyframe.llm.segments import DIGEST_BYTES, SEGMENT_KEYS, split_into_segments
from tallyframe.llm.tasks import map_groups
from tallyframe.operators.ordering import with_rows_before
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored

SHARD_TURNS = 8_192
SEGMENT_TURNS = 4_096

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NODE_KEYS = ["conv_id", "depth"]
_DIGEST_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct turn prefix and its members are the conversations with that prefix.

    `nodes` is keyed by the smallest member `conv_id` and `depth` (0 for the root). It also contains `parent_conv_id`,
    the member count `n_convs`, the child count `n_children`, and two subtree aggregates: `n_leaves`, and `saved_bytes`,
    the text bytes saved by storing each node's last turn once for all its members.

    `ends` lists the `members` that terminate at each node, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the SHA-256 of the sorted, comma-separated ids ending at each node.

        The hash must be computed sequentially, so a node's chunks are streamed through a single task one at a time.
        """

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = (
                record
                for batch in batches
                for record in zip(*batch.to_pydict().values())
            )
            digests = (
                (*node, _concat_sha256(record[-1] for record in group))
                for node, group in groupby(records, itemgetter(0, 1))
            )
            while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
                yield pa.record_batch(
                    list(map(list, zip(*rows))), [*_NODE_KEYS, "ends_sha256"]
                )

        sorted_ends = self.ends.repartition(*_NODE_KEYS).sortWithinPartitions(
            *_NODE_KEYS, col("members")[0]
        )
        serialized = sorted_ends.select(*_NODE_KEYS, array_join("members", ","))
        id_type = self.nodes.schema["conv_id"].dataType.simpleString()
        digests = serialized.mapInArrow(
            hash_batches, f"conv_id {id_type}, depth bigint, ends_sha256 string"
        )
        return self.nodes.join(digests, _NODE_KEYS, "left").fillna(
            {"ends_sha256": _concat_sha256([])}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """Build a prefix trie from one row per turn. Pass ids in `conversations` to include conversations with no turns.

    Ids must be integers or strings, and rows with a null id are dropped. Turns are compared by role and text, treating
    null as empty. They are sorted by `order`, nulls first, with ties broken by a hash of role and text. Duplicate rows
    count as separate turns. With no conversations, the trie has no nodes, not even a root. Other columns are ignored.

    Each text is hashed to 128 bits on read and is never shuffled. A shard holds about `shard_turns` turns and needs
    about 1 KB of memory per turn. Conversations are split every `segment_turns` turns, so even one that dominates the
    table is distributed across many shards. Neither setting affects the result.
    """
    id_type = "string" if turns.select(key).dtypes[0][1] == "string" else "bigint"
    id_col = col(key).cast(id_type).alias("id")
    content_cols = [
        coalesce(source, lit("")).alias(name)
        for name, source in {"role": role, "text": text}.items()
    ]
    conversation_ids = None if conversations is None else conversations.select(id_col)
    normalized_turns = turns.select(id_col, col(order).alias("turn"), *content_cols)
    trie = _merge_partial_nodes(
        _build_partial_nodes(
            normalized_turns, conversation_ids, shard_turns, segment_turns
        )
    )
    is_placeholder = col("parent_conv_id").isNull() & (col("depth") > 0)
    return PrefixTrie(trie.nodes.where(~is_placeholder), trie.ends)


@stored
def _build_partial_nodes(
    turns: DataFrame, listed: DataFrame | None, shard_turns: int, segment_turns: int
) -> DataFrame:
    """Build per-shard nodes. Continuation segments get an extra first pass to compute earlier segments' descendant sums."""
    short_segments, long_segments = split_into_segments(turns, listed, segment_turns)
    null_descendant_sums = {"below": lit(None).cast("array<bigint>")}
    segments = short_segments.withColumns(null_descendant_sums)
    if long_segments is not None:
        continuations = long_segments.where(col("start") > 0).withColumns(
            null_descendant_sums
        )
        nodes = _merge_partial_nodes(
            _build_shard_nodes(continuations, shard_turns, segment_turns)
        ).nodes
        roots = nodes.where(col("parent_conv_id").isNull())
        segments = segments.unionByName(
            long_segments.join(
                _compute_descendant_sums(long_segments, roots, segment_turns),
                SEGMENT_KEYS,
            )
        )
    return _build_shard_nodes(segments, shard_turns, segment_turns)


def _compute_descendant_sums(
    segments: DataFrame, roots: DataFrame, segment_turns: int
) -> DataFrame:
    """Compute `below`: the child count, leaf count and saved bytes that each segment contributes to its last node.

    Each continuation subtrie is attributed to its smallest member id, so every ancestor counts it exactly once.
    """
    subtrie_sums = roots.select(
        col("conv_id").alias("id"),
        (col("depth") - segment_turns).alias("start"),
        *_SUM_COLUMNS,
    )
    reverse_window = Window.partitionBy("id").orderBy(desc("start"))
    descendant_sums = array(
        col("n_children"),
        *(F.sum(name).over(reverse_window) for name in ("n_leaves", "saved_bytes")),
    )
    return (
        segments.select(SEGMENT_KEYS)
        .join(subtrie_sums, SEGMENT_KEYS, "left")
        .fillna(0)
        .select(*SEGMENT_KEYS, descendant_sums.alias("below"))
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Merge partial nodes on shard boundaries and propagate the merged keys to their children and `ends` rows."""
    complete_nodes = partial_nodes.where(col("node").isNull())
    boundary_nodes = partial_nodes.where(col("node").isNotNull())
    aggregates = [
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_parts"),
        *(F.sum(n).alias(n) for n in _SUM_COLUMNS),
    ]
    merged = materialize(
        boundary_nodes.groupBy("node", "parent", "depth").agg(*aggregates)
    )

    nodes = complete_nodes.unionByName(merged, allowMissingColumns=True)
    parents = merged.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children AS n_siblings"
    )
    boundary_children = nodes.where(col("parent").isNotNull()).select(
        "parent", *_NODE_KEYS, *_SUM_COLUMNS
    )
    columns = [*_NODE_KEYS, "parent_conv_id", *_SUM_COLUMNS]
    resolved_children = skew_aware_join(
        boundary_children, parents, ["parent"], "n_siblings"
    ).select(columns)

    is_terminal = size("members") > 0
    boundary_ends = boundary_nodes.where(is_terminal).select("node", "members")
    resolved_ends = skew_aware_join(
        boundary_ends,
        merged.select("node", *_NODE_KEYS, "n_parts"),
        ["node"],
        "n_parts",
    )
    return PrefixTrie(
        nodes.where(col("parent").isNull()).select(columns).union(resolved_children),
        complete_nodes.where(is_terminal)
        .select(*_NODE_KEYS, "members")
        .union(resolved_ends.select(*_NODE_KEYS, "members")),
    )


@stored
def _build_shard_nodes(
    paths: DataFrame, shard_turns: int, segment_turns: int
) -> DataFrame:
    """Build each shard's nodes. Boundary nodes have a digest in `node`, which their children reference in `parent`."""
    weight = size("path") + 1
    with_offsets = with_rows_before(
        paths, [col("stem"), col("path"), col("id")], weight
    )
    current_shard, next_shard = (
        floor((col("rows_before") + offset) / shard_turns) for offset in (0, weight)
    )
    # Replicate each shard's last conversation to the next shard so it can detect nodes that were already counted.
    replicated = with_offsets.withColumn(
        "shard", explode(array_distinct(array(current_shard, next_shard)))
    )
    rows = replicated.select(
        "shard",
        *paths.columns,
        (current_shard != col("shard")).alias("is_earlier"),
        "rows_before",
    )
    id_type = paths.schema["id"].dataType.simpleString()
    id_fields = f"conv_id {id_type}, parent_conv_id {id_type}, members array<{id_type}>, node binary, parent binary"
    schema = ", ".join(
        [id_fields, *(f"{name} bigint" for name in ("depth", *_SUM_COLUMNS))]
    )
    return map_groups(
        rows, ["shard"], lambda shard: _walk_shard(shard, segment_turns), schema
    )


@dataclass(slots=True)
class _Node:
    """A shard-local trie node. `members` and `ending` are bitsets over the shard's segments."""

    parent: _Node | None
    depth: int
    members: int
    ending: int = 0
    digest: bytes | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0


def _walk_shard(shard: pa.Table, segment_turns: int) -> pa.Table:
    # Assign bits in id order, so the lowest set bit is the smallest member. The previous shard's replicated row sorts last.
    shard = shard.sort_by([("is_earlier", "ascending"), ("id", "ascending")])
    ids, paths, sizes, is_replica = (
        shard[name].to_pylist() for name in ("id", "path", "sizes", "is_earlier")
    )
    starts, prefix_hashes, descendant_sums = (
        shard[name].to_pylist() for name in ("start", "stem", "below")
    )
    local_mask = (1 << is_replica.count(False)) - 1
    boundary_mask = ~local_mask | 1 << int(shard["rows_before"].to_numpy().argmax())

    nodes = list(_traverse_depth_first(paths, prefix_hashes, local_mask, segment_turns))
    for node in nodes:
        if node.members & boundary_mask:
            member = _lowest_set_bit(node.members)
            hash_input = (
                node.parent.digest + paths[member][node.depth - 1]
                if node.parent
                else prefix_hashes[member].encode()
            )
            node.digest = hashlib.sha256(hash_input).digest()[:DIGEST_BYTES]
        if node.depth == segment_turns:
            member_sums = (
                descendant_sums[bit] or (0, 0, 0)
                for bit in _iter_set_bits(node.members & local_mask)
            )
            node.n_children, node.n_leaves, node.saved_bytes = map(
                sum, zip(*member_sums)
            )
    for node in reversed(nodes):
        _finalize_node(
            node,
            local_mask,
            sizes[_lowest_set_bit(node.members)][node.depth - 1] if node.parent else 0,
        )

    id_type = shard["id"].type
    columns = {
        "conv_id": pa.array(
            [ids[_lowest_set_bit(node.members)] for node in nodes], id_type
        ),
        "parent_conv_id": pa.array(
            [
                node.parent and ids[_lowest_set_bit(node.parent.members)]
                for node in nodes
            ],
            id_type,
        ),
        "members": pa.array(
            [
                [ids[bit] for bit in _iter_set_bits(node.ending & local_mask)]
                for node in nodes
            ],
            pa.list_(id_type),
        ),
        "node": pa.array([node.digest for node in nodes], pa.binary()),
        "parent": pa.array(
            [node.parent and node.parent.digest for node in nodes], pa.binary()
        ),
        "depth": pa.array(
            [starts[_lowest_set_bit(node.members)] + node.depth for node in nodes],
            pa.int64(),
        ),
    }
    counts = {
        name: pa.array([getattr(node, name) for node in nodes], pa.int64())
        for name in _SUM_COLUMNS
    }
    return pa.table(columns | counts)


def _traverse_depth_first(
    paths: Sequence[Sequence[bytes]],
    prefix_hashes: Sequence[str],
    local_mask: int,
    segment_turns: int,
) -> Iterator[_Node]:
    """Yield nodes with a member in `local_mask`, in preorder. Paths of length `segment_turns` continue in the next segment."""
    postings = defaultdict(int)
    by_length = defaultdict(int)
    by_prefix = defaultdict(int)
    for bit, (path, prefix_hash) in enumerate(zip(paths, prefix_hashes)):
        by_length[len(path)] |= 1 << bit
        by_prefix[prefix_hash] |= 1 << bit
        for posting_key in enumerate(path):
            postings[posting_key] |= 1 << bit

    stack = [
        _Node(None, 0, members)
        for members in by_prefix.values()
        if members & local_mask
    ]
    while stack:
        node = stack.pop()
        exhausted = node.members & by_length[node.depth]
        node.ending = exhausted if node.depth < segment_turns else 0
        yield node
        unassigned = (node.members ^ exhausted) & local_mask
        while unassigned:
            child_members = (
                node.members
                & postings[node.depth, paths[_lowest_set_bit(unassigned)][node.depth]]
            )
            stack.append(_Node(node, node.depth + 1, child_members))
            unassigned &= ~child_members


def _finalize_node(node: _Node, local_mask: int, text_bytes: int) -> None:
    """Compute a node's aggregates and add them to its parent. Its children must be finalized first.

    A node is counted as a child, a leaf and a stored text only in the first shard that contains it. The leaf is
    subtracted again in the first shard where a member continues past it, so summing across shards gives exact totals.
    """
    is_new = not node.members & ~local_mask
    continuing = node.members ^ node.ending
    node.n_convs = (node.members & local_mask).bit_count()
    node.n_leaves += is_new - (continuing != 0 and not continuing & ~local_mask)
    node.saved_bytes += (node.n_convs - is_new) * text_bytes
    if node.parent:
        node.parent.n_children += is_new
        node.parent.n_leaves += node.n_leaves
        node.parent.saved_bytes += node.saved_bytes


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _concat_sha256(chunks: Iterator[str]) -> str:
    digest = hashlib.sha256()
    for i, chunk in enumerate(chunks):
        digest.update(f"{',' if i else ''}{chunk}".encode())
    return digest.hexdigest()
