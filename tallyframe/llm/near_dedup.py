"""Near-duplicate detection by Jaccard similarity of word shingles, using SetSketch locality-sensitive hashing (LSH).

Documents with identical shingle sets are collapsed to one representative. Representatives that match on a band of
registers share an LSH bucket, where their similarity is estimated from the sketches. Candidate pairs are grouped into
connected components, and only texts within the same candidate component are colocated and compared exactly.

Templated texts produce large buckets without reaching the threshold. Estimating or comparing all their pairs would take
quadratic time, so the whole bucket joins one candidate component and `prefix_filter` selects the texts to compare.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    substring,
    xxhash64,
)

from tallyframe.llm import setsketch
from tallyframe.llm.joins import (
    bloom_inner_join,
    deduplicate_by_id,
    split_by_bloom_filter,
    bloom_anti_join,
)
from tallyframe.llm.linking import Comparator, link_small_groups, find_spanning_links
from tallyframe.llm.prefix_filter import candidate_groups
from tallyframe.llm.tasks import binary_to_matrix, apply_batch_udf
from tallyframe.llm.words import split_words
from tallyframe.operators.components import connected_components
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored

_WORD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_SHINGLE_BATCH_SIZE = 1 << 18
# Number of standard errors an estimate may fall below the threshold. This misses about one true link in a million.
_ESTIMATE_MARGIN = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A document is represented by its set of `shingle_words`-word shingles, after ASCII lowercasing. A shorter document
    forms a single shingle, and one without words matches nothing. The default bands miss three pairs in a million at
    a similarity of exactly 0.8, and far fewer above it; a lower threshold needs shorter bands. Documents are compared
    in tiles of about `tile_rows` rows, where a long document counts as one row per `tile_row_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 5
    tile_rows: int = 128
    tile_row_shingles: int = 4_096

    @property
    def n_registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Every link is verified on the full shingle sets. A null or blank text has no shingles and is its own component. The
    result has one row per id; null ids are dropped. Very long texts are not truncated and need about 15 times their size
    in memory, as do the few other texts compared with them at the same time.
    """
    texts = deduplicate_by_id(
        docs.select(col(key).alias("id"), col(text_col).alias("text")), "id"
    )
    return _find_duplicate_components(texts, similarity).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unmodified row per `mark_near_duplicates` component, keeping the smallest id."""
    docs = deduplicate_by_id(docs, key)
    components = _find_duplicate_components(
        docs.select(col(key).alias("id"), col(text_col).alias("text")), similarity
    )
    return bloom_anti_join(
        docs, components.where(~col("kept")).select(col("id").alias(key)), key
    )


def compute_shingle_sets(texts: pa.StringArray, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        width = max(1, min(shingle_words, end - start))
        shifted_hashes = (
            hashes[start + offset : end - width + 1 + offset] for offset in range(width)
        )
        shingles = np.sort(
            reduce(
                lambda acc, word_hashes: acc * _WORD_MULTIPLIER + word_hashes,
                shifted_hashes,
            )
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


@stored
def _find_duplicate_components(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, similarity))
    representative = F.min(struct("id", "n_shingles", "registers")).alias("first")
    by_digest = (
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(representative, count("*").alias("copies"))
    )
    distinct_sets = materialize(by_digest.select("digest", "copies", "first.*"))
    candidate_components = connected_components(
        _find_candidate_links(distinct_sets, similarity)
    )
    verified_components = connected_components(
        _verify_links(candidate_components, distinct_sets, texts, similarity)
    )
    sets_with_roots = distinct_sets.join(
        verified_components, col("id") == col("node"), "left"
    )
    duplicate_sets = sets_with_roots.where(
        col("root").isNotNull() | (col("copies") > 1)
    )
    roots = materialize(
        duplicate_sets.select("digest", "copies", coalesce("root", "id").alias("root"))
    )
    empty_docs = sketches.where(col("n_shingles") == 0).select(
        "id", "n_shingles", col("id").alias("component_id")
    )
    non_empty_docs = sketches.where(col("n_shingles") > 0).drop("registers")
    labeled_docs = skew_aware_join(non_empty_docs, roots, ["digest"], "copies").select(
        "id", "n_shingles", coalesce("root", "id")
    )
    return empty_docs.union(labeled_docs).withColumn(
        "kept", col("id") == col("component_id")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_registers(shingles: np.ndarray) -> bytes:
        batch_starts = range(0, len(shingles) or 1, _SHINGLE_BATCH_SIZE)
        partial_sketches = (
            setsketch.sketch(
                shingles[start:][:_SHINGLE_BATCH_SIZE], similarity.n_registers
            )
            for start in batch_starts
        )
        return reduce(setsketch.merge, partial_sketches).tobytes()

    def sketch_texts(batch: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(batch, similarity.shingle_words)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                (hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets),
                pa.binary(),
            ),
            "registers": pa.array(map(compute_registers, shingle_sets), pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    sketch = apply_batch_udf(
        sketch_texts, "n_shingles bigint, digest binary, registers binary", "text"
    )
    return texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")


def _find_candidate_links(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link sets that share an LSH bucket. In small buckets, prune pairs whose estimate rules out the threshold."""
    band_bytes = similarity.band_registers * setsketch.REGISTER_DTYPE.itemsize
    band_starts = range(1, similarity.bands * band_bytes, band_bytes)
    band_hashes = array(
        *(
            xxhash64(lit(start), substring("registers", start, band_bytes))
            for start in band_starts
        )
    )
    entries = distinct_sets.select("id", explode(band_hashes).alias("group"))
    agg_exprs = (
        count("*").alias("size"),
        F.min("id").alias("least"),
        bit_xor(xxhash64("id")).alias("roster"),
    )
    shared_buckets = entries.groupBy("group").agg(*agg_exprs).where(col("size") > 1)
    # Near duplicates collide in most bands, so deduplicate buckets that have the same members.
    buckets = materialize(
        shared_buckets.groupBy("size", "least", "roster")
        .agg(F.min("group").alias("group"))
        .drop("roster")
    )
    members = skew_aware_join(
        split_by_bloom_filter(entries, buckets, "group")[0], buckets, ["group"], "size"
    ).dropna(subset="size")
    members = materialize(members)
    is_small = col("size") <= similarity.tile_rows
    std_error = math.sqrt(
        similarity.threshold * (1 - similarity.threshold) / similarity.n_registers
    )
    min_estimate = similarity.threshold - _ESTIMATE_MARGIN * std_error - 0.01

    def make_comparator(tile: pa.Table) -> Comparator:
        registers = binary_to_matrix(tile["registers"], setsketch.REGISTER_DTYPE)
        sizes = tile["n_shingles"].to_numpy()

        def compare(row: int, others: np.ndarray) -> np.ndarray:
            is_candidate = _passes_size_filter(
                sizes[row], sizes[others], similarity.threshold
            )
            # Most pairs have far too few matching registers, so prune them before the costly likelihood estimate.
            is_candidate[is_candidate] = (
                registers[others[is_candidate]] == registers[row]
            ).mean(axis=1) >= min_estimate - std_error
            if len(candidates := others[is_candidate]):
                estimates = setsketch.estimate_similarity(
                    registers[row], sizes[row], registers[candidates], sizes[candidates]
                )
                is_candidate[is_candidate] = estimates >= min_estimate
            return is_candidate

        return compare

    payloads = split_by_bloom_filter(
        distinct_sets.select("id", "n_shingles", "registers"),
        members.where(is_small),
        "id",
    )[0]
    estimated_links = link_small_groups(
        members.where(is_small), payloads, make_comparator
    )
    return estimated_links.union(members.where(~is_small).select("id", "least"))


def _verify_links(
    components: DataFrame,
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Link the members of each candidate component whose exact Jaccard similarity meets the threshold."""
    nodes = components.select(col("node").alias("id"), "root").union(
        components.select("root", "root").distinct()
    )
    sized_nodes = nodes.join(distinct_sets, "id").select(
        xxhash64("root").alias("group"), "id", col("n_shingles").alias("n")
    )
    weight = ceil(col("n") / similarity.tile_row_shingles)
    members = materialize(sized_nodes.withColumns({"weight": weight, "rank": col("n")}))
    member_texts = materialize(split_by_bloom_filter(texts, members, "id")[0])

    def compute_shingle_lists(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch, similarity.shingle_words)
            ]
        )

    def make_comparator(tile: pa.Table) -> Comparator:
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        n_shingles = np.array([len(shingles) for shingles in shingle_sets])
        distinct_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        encoded_sets = np.split(codes, n_shingles.cumsum()[:-1])
        in_row = np.zeros(len(distinct_shingles), bool)

        def compare(row: int, others: np.ndarray) -> np.ndarray:
            is_similar = _passes_size_filter(
                n_shingles[row], n_shingles[others], similarity.threshold
            )
            if len(candidates := others[is_similar]):
                in_row[encoded_sets[row]] = True
                is_shared = in_row[
                    np.concatenate([encoded_sets[other] for other in candidates])
                ]
                in_row[encoded_sets[row]] = False
                overlap = np.add.reduceat(
                    is_shared, n_shingles[candidates].cumsum() - n_shingles[candidates]
                )
                is_similar[is_similar] = _meets_threshold(
                    overlap,
                    n_shingles[row] + n_shingles[candidates] - overlap,
                    similarity.threshold,
                )
            return is_similar

        return compare

    links, unresolved_df = find_spanning_links(
        members, member_texts, make_comparator, similarity.tile_rows, linear_only=True
    )
    if unresolved_df is None:
        return links
    elements = apply_batch_udf(compute_shingle_lists, "array<bigint>", "text").alias(
        "elements"
    )
    groups = candidate_groups(
        bloom_inner_join(member_texts, unresolved_df, "id").select(
            "id", "tile", elements
        ),
        similarity.threshold,
    )
    payloads = split_by_bloom_filter(member_texts, groups, "id")[0]
    prefix_result = find_spanning_links(
        groups.withColumn("weight", weight),
        payloads,
        make_comparator,
        similarity.tile_rows,
    )
    return links.union(prefix_result.links)


def _passes_size_filter(
    size: int, other_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    return _meets_threshold(
        np.minimum(size, other_sizes), np.maximum(size, other_sizes), threshold
    )


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: float
) -> np.ndarray:
    # Division is correctly rounded, so a ratio equal to the threshold yields exactly the same floating-point value.
    return numerator / denominator >= threshold
