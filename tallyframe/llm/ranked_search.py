"""Exact top-k BM25 search using term-at-a-time scoring with accumulator pruning.

Query terms are processed rarest first. Once the remaining terms cannot raise a new document to the k-th best partial
score, no more accumulators are created, and the long posting lists of common terms are probed only for existing
candidates. This is the rank-safe form of the continue strategy of Moffat and Zobel, Self-Indexing Inverted Files (1996).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyframe.llm.inverted_index import POSTING_DTYPE, InvertedIndex, split_terms
from tallyframe.llm.joins import deduplicate_by_id
from tallyframe.llm.tasks import get_bytes_and_offsets, apply_batch_udf, map_groups
from tallyframe.workspace import materialize, stored

BLOCK_TERMS = 100_000


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, which makes scores independent of summation order.

    A document's score is the sum of `weight * impact` over all query terms, including repeats. `saturation` is the
    standard k1 parameter scaled by 10, and `length_share` is b scaled by 100.
    """

    saturation: int = 8
    length_share: int = 75

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the IDF, scaled by 1,000, of a term that occurs in `doc_freq` of `n_docs` documents."""
        return floor(1000 * ln((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norm(self, length: Column, n_docs: int, total_length: int) -> Column:
        """Return the document length normalization factor, scaled so that the mean length gives 100."""
        scaled = length.cast("decimal(19,0)") * (self.length_share * n_docs)
        return (
            100
            - self.length_share
            + call_function("div", scaled, lit(max(total_length, 1)))
        )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, scaled by 1,000,000."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.saturation * norms)
        )


class PostingList(NamedTuple):
    """A query term's postings in one shard: ascending `docs`, their `impacts`, and the term's score upper bound."""

    docs: np.ndarray
    impacts: np.ndarray
    weight: int
    bound: int


@stored
def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
    key: str = "query_id",
    text: str = "text",
) -> DataFrame:
    """Return each query's top `k` documents with a positive score: query id, 1-based `rank`, document id and `score`.

    Ties are broken by ascending id. Statistics cover the whole index, excluding documents with no terms. Null or empty
    queries return no results, as does any query against an empty index. Long queries are not truncated. Rows with a
    null id are dropped, and queries are deduplicated by id. If the query and document id columns have the same name,
    the query column is prefixed with `query_`. Other columns are ignored.

    Each task searches one shard for one block of queries (about `block_terms` terms) and returns at most `k` rows per
    query, so neither the corpus nor the query set has to fit in memory.
    """
    lengths = index.documents.select(explode("lengths").alias("length")).where(
        col("length") > 0
    )
    n_docs, total_length = lengths.agg(count("*"), zeroifnull(F.sum("length"))).first()
    query_terms = materialize(_count_query_terms(queries, key, text))
    n_blocks = max(1, math.ceil(query_terms.count() / block_terms))

    doc_freqs = (
        index.postings.join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("holders"))
    )
    term_weights = doc_freqs.withColumn(
        "weight", scoring.weight(col("holders"), n_docs)
    ).where(col("weight") > 0)
    by_block = query_terms.groupBy(
        "term", pmod(xxhash64("query"), n_blocks).alias("block")
    )
    term_queries = materialize(
        by_block.agg(collect_list(struct("query", "repeats")).alias("uses")).join(
            term_weights, "term"
        )
    )

    norms = transform(
        "lengths", lambda length: scoring.norm(length, n_docs, total_length)
    ).alias("norms")
    block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
    doc_metadata = index.documents.select("shard", "ids", norms).withColumn(
        "block", block_ids
    )
    search_input = index.postings.join(term_queries, "term").unionByName(
        doc_metadata, allowMissingColumns=True
    )
    query_type = query_terms.schema["query"].dataType
    id_type = doc_metadata.schema["ids"].dataType.elementType
    schema = (
        f"query {query_type.simpleString()}, id {id_type.simpleString()}, score bigint"
    )
    shard_results = map_groups(
        search_input,
        ["shard", "block"],
        lambda rows: _search_shard(rows, k, scoring),
        schema,
    )

    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    top_k = shard_results.select("query", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )
    return top_k.toDF(
        f"query_{key}" if key == index.key else key, "rank", index.key, "score"
    )


def accumulate_scores(
    terms: Sequence[PostingList], n_docs: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate documents and exact scores, including the top `k` and all ties. `terms` are ordered rarest first."""
    scores = np.zeros(n_docs, np.int64)
    candidates = np.empty(0, np.intp)
    remaining_bound = sum(term.bound for term in terms)
    kth_score = 0
    for docs, impacts, weight, bound in terms:
        if remaining_bound >= kth_score:
            candidates = np.concatenate(
                [candidates, docs[(scores[docs] == 0) & (impacts > 0)]]
            )
        else:
            candidates = candidates[scores[candidates] + remaining_bound >= kth_score]
            positions = np.searchsorted(docs[:-1], candidates)
            positions = positions[docs[positions] == candidates]
            docs = docs[positions]
            impacts = impacts[positions]
        scores[docs] += weight * impacts
        remaining_bound -= bound
        if len(candidates) >= k:
            kth_score = np.partition(scores[candidates], -k)[-k]
    return candidates, scores[candidates]


def _count_query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        return split_terms(texts).as_lists()

    texts = deduplicate_by_id(
        queries.select(col(key).alias("query"), col(text).alias("text")), "query"
    )
    tokenized = texts.select(
        "query", apply_batch_udf(tokenize, "array<string>", "text").alias("terms")
    )
    query_terms = tokenized.select("query", explode("terms").alias("term"))
    return query_terms.groupBy("query", "term").agg(count("*").alias("repeats"))


def _search_shard(rows: pa.Table, k: int, scoring: Bm25) -> pa.Table:
    """Return the top `k` documents in one shard for each query in one block."""
    doc_metadata = rows.filter(rows["term"].is_null())
    ids = doc_metadata["ids"][0].values
    norms = doc_metadata["norms"][0].values.to_numpy()
    terms = rows.filter(rows["term"].is_valid()).sort_by(
        [("holders", "ascending"), ("term", "ascending")]
    )
    data, offsets = get_bytes_and_offsets(terms["postings"].combine_chunks())
    postings = data.view(POSTING_DTYPE)
    offsets = offsets // POSTING_DTYPE.itemsize
    docs = postings["doc"].astype(np.intp)
    impacts = scoring.impacts(postings["count"].astype(np.int64), norms[docs])

    postings_by_query = {}
    for start, end, weight, occurrences in zip(
        offsets, offsets[1:], terms["weight"].to_pylist(), terms["uses"].to_pylist()
    ):
        term_postings = docs[start:end], impacts[start:end]
        max_impact = int(term_postings[1].max())
        for occurrence in occurrences:
            query_weight = weight * occurrence["repeats"]
            postings_by_query.setdefault(occurrence["query"], []).append(
                PostingList(*term_postings, query_weight, query_weight * max_impact)
            )

    id_ranks = pc.rank(ids).to_numpy()
    query_ids = []
    top_docs = []
    top_scores = []
    for query_id, posting_lists in postings_by_query.items():
        candidates, scores = accumulate_scores(posting_lists, len(ids), k)
        top_k = np.lexsort([id_ranks[candidates], -scores])[:k]
        query_ids += [query_id] * len(top_k)
        top_docs += candidates[top_k].tolist()
        top_scores += scores[top_k].tolist()
    return pa.table(
        {
            "query": pa.array(query_ids, terms["uses"].type.value_type["query"].type),
            "id": ids.take(pa.array(top_docs, pa.int64())),
            "score": pa.array(top_scores, pa.int64()),
        }
    )
