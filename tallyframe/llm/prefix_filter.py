"""Exact prefix filtering for a Jaccard threshold, based on Xiao et al., Efficient Similarity Joins (2008).

Elements are ordered by ascending frequency. Two sets have no overlap before their first common element, so they can be
similar only if both suffixes from that element on are long enough. This prunes sets that share only a template.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from tallyframe.llm.tasks import flatten_with_offsets, map_groups
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored


@stored
def candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Group sets so that any two with a similarity of `threshold` or more share at least one group.

    `sets` has an `id`, an array of distinct `elements` and a `tile` id; each tile must fit in a single task. Elements
    are counted and looked up once per tile, so tiles of similar sets are cheapest.

    Returns `group`, `id`, the set size `n` and `rank`: the number of the set's elements that are rarer than all those
    that assigned it to the group. Low-rank sets are the most likely to link.
    """
    size, suffix_length = col("n"), col("n_left")
    prefixes = materialize(_compute_prefixes(materialize(sets), threshold))
    # Upper bound on the size of a set that could match one containing this element, with slack for rounding.
    max_match_size = F.max(suffix_length * (1 + 1 / threshold) - size + 1).alias(
        "reach"
    )
    agg_exprs = (
        count("*").alias("holders"),
        F.min(struct("n", "id")).alias("smallest"),
        max_match_size,
    )
    element_stats = materialize(
        prefixes.groupBy("element").agg(*agg_exprs).where(col("holders") > 1)
    )
    max_similarity = suffix_length / (size + col("smallest.n") - suffix_length)
    candidates = skew_aware_join(prefixes, element_stats, ["element"], "holders").where(
        (max_similarity >= threshold) & (size <= col("reach"))
    )
    # Similar sets share many elements. Group elements with the same smallest set so each pair is compared about once.
    return candidates.groupBy(xxhash64("smallest.id").alias("group"), "id", "n").agg(
        F.min(size - suffix_length).alias("rank")
    )


def _compute_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each shared `element` in a set's prefix, with the length `n_left` of the suffix starting at it."""
    tile_counts = materialize(
        map_groups(
            sets,
            ["tile"],
            _count_tile_elements,
            "tile bigint, element bigint, count bigint",
        )
    )
    shared_elements = materialize(
        tile_counts.groupBy("element")
        .agg(F.sum("count").alias("holders"))
        .where(col("holders") > 1)
    )
    frequencies = skew_aware_join(
        tile_counts.drop("count"), shared_elements, ["element"], "holders"
    ).dropna(subset="holders")
    schema = f"id {sets.schema['id'].dataType.simpleString()}, n bigint, element bigint, n_left bigint"
    combined_df = sets.unionByName(frequencies, allowMissingColumns=True)
    return map_groups(
        combined_df,
        ["tile"],
        lambda tile: _compute_tile_prefixes(tile, threshold),
        schema,
    )


def _count_tile_elements(sets: pa.Table) -> pa.Table:
    elements, counts = np.unique(
        sets["elements"].combine_chunks().flatten(), return_counts=True
    )
    return pa.table(
        {
            "tile": pa.repeat(sets["tile"][0], len(elements)),
            "element": elements,
            "count": counts,
        }
    )


def _compute_tile_prefixes(tile: pa.Table, threshold: float) -> pa.Table:
    sets = tile.filter(tile["elements"].is_valid())
    shared_elements = tile.filter(tile["element"].is_valid()).sort_by(
        [("holders", "descending"), ("element", "ascending")]
    )
    elements, offsets = flatten_with_offsets(sets["elements"].combine_chunks())
    sizes = np.diff(offsets).astype(np.int64)
    element_indices = (
        pc.index_in(elements, shared_elements["element"]).fill_null(-1).to_numpy()
    )
    # Sort each set's shared elements by descending frequency.
    packed_indices = np.sort(
        (np.arange(len(sets)).repeat(sizes) << 32 | element_indices)[
            element_indices >= 0
        ]
    )
    set_indices = packed_indices >> 32
    element_indices = packed_indices & 0xFFFFFFFF
    suffix_lengths = np.arange(1, len(packed_indices) + 1) - np.searchsorted(
        set_indices, set_indices
    )
    columns = {
        "id": sets["id"].take(set_indices),
        "n": sizes[set_indices],
        "element": shared_elements["element"].take(element_indices),
    }
    return pa.table(columns | {"n_left": suffix_lengths}).filter(
        suffix_lengths / sizes[set_indices] >= threshold
    )
