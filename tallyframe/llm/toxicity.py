"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tallyframe.llm.joins import bloom_inner_join, unused_name
from tallyframe.llm.lexicon import learn_lexicons, with_features
from tallyframe.operators.relational import union_all
from tallyframe.workspace import materialize, scratch_steps

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000

# Regularize with a minimum leaf size, and sample half of the features per split so that no single feature dominates.
_GBT_PARAMS = {
    "maxDepth": 3,
    "stepSize": 0.3,
    "maxBins": 256,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.5",
    "seed": 0,
}

_NUM_FOLDS = 4
# Boosting runs many short jobs over a small feature table, so it is fastest with few partitions.
_TRAINING_TASKS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `fit_toxicity`. If `trees` is None, every score is 0."""

    lexicon: DataFrame | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add `score_col` with the probability that each row's full text is toxic.

        Null text is scored as empty text, and duplicate rows are each scored. Very long texts are not truncated
        and need about 15 times their size in memory.
        """
        if self.trees is None:
            return docs.withColumn(score_col, lit(0.0))
        # Spark ML models cannot overwrite columns, so use temporary names that do not collide with the input.
        features_col, raw_col, calibrated_col = map(
            unused_name, ("features", "raw", "calibrated")
        )
        raw_scores = _add_raw_score(
            self.trees,
            _add_feature_vector(docs, self.lexicon, text_col, features_col),
            features_col,
            raw_col,
        )
        scored = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
            .transform(raw_scores)
        )
        return scored.withColumn(score_col, col(calibrated_col)).drop(
            features_col, raw_col, calibrated_col
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        score_col = unused_name("score")
        return (
            self.score(docs, text_col, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a lexicon, a GBT classifier and a calibration model on at most `max_training_rows` labelled documents.

    Documents are sampled by id hash. Labels are 1 for toxic and 0 for clean; other values and labels with no matching
    document are ignored. Examples are deduplicated by id and by text, and are toxic if any duplicate is labelled toxic.

    The lexicon holds all words and stems, in any language, that reliably indicate toxicity. Training features use
    out-of-fold lexicons to avoid target leakage and match scoring on unseen text. One fold is held out for
    calibration. If the training folds do not contain both classes, the returned model scores everything 0.
    """
    with scratch_steps() as keep:
        examples = materialize(
            _sample_training_examples(
                docs, labels, max_training_rows, id_col, text_col, label_col
            )
        )
        is_train = col("fold") > 0
        classes = collect_set(when(is_train, col("label")))
        toxic_rate, n_classes = examples.agg(avg("label"), size(classes)).first()
        if n_classes < 2:
            return ToxicityModel()

        *oof_lexicons, lexicon = learn_lexicons(examples, _NUM_FOLDS, toxic_rate)
        folds = (
            _add_feature_vector(examples.where(col("fold") == fold), oof_lexicon)
            for fold, oof_lexicon in enumerate(oof_lexicons)
        )
        features_df = materialize(
            union_all(folds).drop("text").repartition(_TRAINING_TASKS)
        )
        classifier = GBTClassifier(
            maxIter=n_trees, predictionCol="", **_GBT_PARAMS
        ).setRawPredictionCol("")
        gbt_model = classifier.fit(features_df.where(is_train))
        return ToxicityModel(
            keep(lexicon),
            gbt_model,
            fit_calibration(_add_raw_score(gbt_model, features_df.where(~is_train))),
        )


def fit_calibration(raw_scores: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression that maps a `raw` score in [0, 1] to the probability that `label` is 1.

    Trees produce many tied scores, so rows are first aggregated into one weighted point per score. A synthetic clean
    example at 0 and a toxic one at 1 keep the fit defined however few rows there are.
    """
    with scratch_steps():
        endpoints = raw_scores.sparkSession.range(0, 2, numPartitions=1).select(
            "id", "id"
        )
        by_score = raw_scores.select("raw", "label").union(endpoints).groupBy("raw")
        points = materialize(
            by_score.agg(avg("label").alias("label"), count("*").alias("weight"))
        )
        return IsotonicRegression(featuresCol="raw", weightCol="weight").fit(points)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    texts = docs.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    typed_labels = labels.select(
        col(id_col).cast(texts.schema["id"].dataType).alias("id"),
        col(label_col).cast("int"),
    )
    valid_labels = (
        typed_labels.where(col(label_col).isin(0, 1))
        .groupBy("id")
        .agg(F.max(label_col).alias("label"))
    )
    sample = materialize(
        valid_labels.join(texts.select("id"), "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_rows)
    )
    deduplicated = (
        bloom_inner_join(texts, sample, "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return deduplicated.withColumn(
        "fold", pmod(xxhash64("text"), _NUM_FOLDS).cast("int")
    )


def _add_feature_vector(
    docs: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    features_col: str = "features",
) -> DataFrame:
    return with_features(docs, lexicon, text_col, features_col).withColumn(
        features_col, array_to_vector(features_col)
    )


def _add_raw_score(
    gbt_model: GBTClassificationModel,
    df: DataFrame,
    features_col: str = "features",
    raw_col: str = "raw",
) -> DataFrame:
    """Add `raw_col` with the GBT model's uncalibrated probability of the toxic class."""
    predictions = (
        gbt_model.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(raw_col)
        .transform(df)
    )
    return predictions.withColumn(raw_col, vector_to_array(raw_col)[1])
