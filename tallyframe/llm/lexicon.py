"""Learn and apply lexicons of words and stems that indicate toxicity, stored as DataFrames of any size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    nvl,
    octet_length,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyframe.llm.joins import split_by_bloom_filter, unused_name
from tallyframe.llm.tasks import apply_batch_udf, slice_batches, cache_per_worker
from tallyframe.llm.toxicity_features import FEATURES, FeatureExtractor, distinct_terms
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize

BROADCAST_BYTES = 2 << 20

_MIN_TERM_WEIGHT = 0.1
# Z-score of the Wilson interval: the number of standard errors by which a term's toxic rate is discounted.
_WILSON_Z = 2.0


def learn_lexicons(
    examples: DataFrame, n_folds: int, base_rate: float
) -> list[DataFrame]:
    """Learn one lexicon per held-out fold, followed by one from all `examples` (columns `text`, `label` and `fold`).

    Each lexicon has `term`, its document frequency `n_docs`, and a `weight` from 0.1 to 1: the confidence that the toxic
    rate of documents with the term exceeds `base_rate`. There is no limit on the length or number of terms.
    """
    count_cols = [
        f"{label}_{fold}" for fold in range(n_folds) for label in ("clean", "toxic")
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms = distinct_terms(batch["text"])
            col_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            flat_indices = terms.codes * len(count_cols) + col_indices.repeat(
                np.diff(terms.bounds)
            )
            counts = np.bincount(
                flat_indices, minlength=len(terms.distinct) * len(count_cols)
            ).astype(np.int32)
            yield pa.record_batch(
                [terms.distinct, *counts.reshape(-1, len(count_cols)).T],
                ["term", *count_cols],
            )

    def compute_weight(folds: Sequence[int]) -> Column:
        n_toxic, n_clean = (
            sum(F.sum(f"{label}_{fold}") for fold in folds)
            for label in ("toxic", "clean")
        )
        return F.pow(
            greatest(
                (_wilson_lower_bound(n_toxic, n_clean) - base_rate) / (1 - base_rate),
                lit(0),
            ),
            2,
        )

    partial_counts = examples.mapInArrow(
        count_terms, ", ".join(["term string", *(f"{name} int" for name in count_cols)])
    )
    training_folds = [
        [fold for fold in range(n_folds) if fold != held_out]
        for held_out in range(n_folds + 1)
    ]
    agg_exprs = sum(map(F.sum, count_cols)).alias("n_docs"), array(
        *map(compute_weight, training_folds)
    ).alias("weights")
    toxic_terms = materialize(
        partial_counts.groupBy("term")
        .agg(*agg_exprs)
        .where(array_max("weights") >= _MIN_TERM_WEIGHT)
    )
    lexicons = (
        toxic_terms.select("term", "n_docs", col("weights")[i].alias("weight"))
        for i in range(n_folds + 1)
    )
    return [lexicon.where(col("weight") >= _MIN_TERM_WEIGHT) for lexicon in lexicons]


def with_features(
    docs: DataFrame,
    lexicon: DataFrame,
    text_col: str,
    features_col: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the array column `features_col` with each text's `FEATURES`, computed using the materialized `lexicon`.

    A lexicon of up to `broadcast_bytes` is broadcast to every worker. A larger one is joined on term, so that each text
    receives only its matching entries. Both strategies produce the same features.
    """
    entries = lexicon.select("term", "weight")
    if (
        entries.agg(zeroifnull(F.sum(octet_length("term") + 8))).first()[0]
        <= broadcast_bytes
    ):
        get_extractor = cache_per_worker(
            docs.sparkSession, FeatureExtractor, dict(entries.collect())
        )
        return docs.withColumn(
            features_col,
            apply_batch_udf(
                lambda texts: _extract_feature_lists(get_extractor(), texts),
                "array<double>",
                text_col,
            ),
        )

    def extract_features(batch: pa.Array) -> pa.Array:
        terms, weights = batch.field("entries").flatten().flatten()
        return _extract_feature_lists(
            FeatureExtractor(dict(zip(terms.to_pylist(), weights.to_pylist()))),
            batch.field("text"),
        )

    keyed_df = docs.select(xxhash64(text_col).alias("digest"), struct("*").alias("row"))
    entries_col = unused_name("entries")
    text_entries = materialize(_entries_by_text(docs, lexicon, text_col))
    joined_df = skew_aware_join(
        keyed_df,
        text_entries,
        ["digest"],
        "copies",
        scatter_by=[col("row").cast("string")],
    )
    udf_input = struct(col(text_col).alias("text"), col(entries_col).alias("entries"))
    unpacked_df = joined_df.select("row.*", col("entries").alias(entries_col))
    return unpacked_df.withColumn(
        features_col, apply_batch_udf(extract_features, "array<double>", udf_input)
    ).drop(entries_col)


def _wilson_lower_bound(n_toxic: Column, n_clean: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of toxic documents."""
    margin = _WILSON_Z * sqrt(
        nvl(try_divide(n_toxic * n_clean, n_toxic + n_clean), lit(0)) + _WILSON_Z**2 / 4
    )
    return (n_toxic + _WILSON_Z**2 / 2 - margin) / (n_toxic + n_clean + _WILSON_Z**2)


def _entries_by_text(docs: DataFrame, lexicon: DataFrame, text_col: str) -> DataFrame:
    """Return the lexicon `entries` and number of `copies` per text `digest`. Hash collisions only add unused entries."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        return distinct_terms(texts).as_lists()

    doc_terms = docs.select(
        xxhash64(text_col).alias("digest"),
        apply_batch_udf(extract_terms, "array<string>", text_col).alias("terms"),
    )
    candidates = split_by_bloom_filter(
        doc_terms.select("digest", explode("terms").alias("term")), lexicon, "term"
    )[0]
    matches = skew_aware_join(
        candidates.groupBy("digest", "term").count(), lexicon, ["term"], "n_docs"
    ).dropna(subset="weight")
    entries = collect_list(struct("term", "weight")).alias("entries")
    return matches.groupBy("digest").agg(entries, F.max("count").alias("copies"))


def _extract_feature_lists(
    extractor: FeatureExtractor, texts: pa.StringArray
) -> pa.ListArray:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, extractor.extract(texts).ravel())
