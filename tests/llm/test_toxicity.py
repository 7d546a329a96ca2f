"""Tests for toxicity scoring using Python reference implementations and held-out accuracy. All insults are synthetic test data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.llm.jobs import toxicity_scores
from tallyframe.llm.lexicon import learn_lexicons, with_features
from tallyframe.llm.toxicity import fit_calibration, fit_toxicity
from tallyframe.llm.toxicity_features import FEATURES, FeatureExtractor
from tallyframe.workspace import materialize
from tests.builders import add_table_file, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
)


def features(*texts, lexicon=None):
    rows = FeatureExtractor(lexicon or {}).extract(pa.array(texts, pa.string()))
    return [dict(zip(FEATURES, row)) for row in rows]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def synthetic_text(seed, is_toxic):
    return " ".join(
        random_words(seed, 30, 500)
        + [f"grumf{suffix}" for suffix in random_words(seed, 3 * is_toxic)]
    )


def reference_lexicon(examples, base_rate):
    doc_freqs = [Counter(), Counter()]
    for text, label, _ in examples:
        words = text.split()
        doc_freqs[label].update(
            {
                *words,
                *(
                    f"{word[:stem_length]}~"
                    for word in words
                    for stem_length in (4, 5, 6, 7)
                ),
            }
        )
    weights = {}
    for term, n_toxic in doc_freqs[1].items():
        n_docs = n_toxic + doc_freqs[0][term]
        wilson_lower_bound = (
            n_toxic + 2 - 2 * math.sqrt(n_toxic * (n_docs - n_toxic) / n_docs + 1)
        ) / (n_docs + 4)
        weights[term] = max(0, (wilson_lower_bound - base_rate) / (1 - base_rate)) ** 2
    return {term: weight for term, weight in weights.items() if weight >= 0.1}


def digits_to_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_features_handle_uppercase_punctuation_and_leetspeak():
    (actual,) = features(
        "YOU 1d1ot, grumfish st*pid thing!", lexicon={"grumf~": 0.5, "thing": 0.25}
    )
    assert actual == pytest.approx(
        {
            "insult_density": 1 / 5,
            "word_density": 0.25 / 5,
            "stem_density": 0.5 / 5,
            "lexicon_density": 1.75 / 5,
            "lexicon_weight": 1.75,
            "strongest_term": 1,
            "second_person_density": 1 / 5,
            "second_person_proximity": 1.75 / 5,
            "capital_rate": 3 / 29,
            "punctuation_rate": 3 / 29,
            "exclamation_rate": 1 / 5,
            "obfuscation_rate": 1 / 5,
            "log_words": np.log(5),
        }
    )


def test_proximity_is_limited_to_five_words_within_a_document():
    actual = features(
        "you a b c d idiot", "you a b c d e idiot", "idiot", None, "you", " "
    )
    assert [row["second_person_proximity"] > 0 for row in actual] == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]
    assert (
        not any(actual[3].values())
        and not any(actual[5].values())
        and not any(features(None)[0].values())
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels_pdf = pq.read_table(f"{sample_tables}/labels.parquet").to_pandas()
    scores_pdf = toxicity_scores(spark, sample_tables).orderBy("doc_id").toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.75
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.02

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), "toxic"] ^= 1
    add_table_file(tmp_path, "labels", pa.table(labels_pdf))
    tables_dir = add_table_file(
        tmp_path, "documents", pq.read_table(f"{sample_tables}/documents.parquet")
    )
    assert (
        toxicity_scores(spark, tables_dir)
        .orderBy("doc_id")
        .toPandas()
        .equals(scores_pdf)
    )


def test_detects_unseen_stem_variants_and_scores_edge_case_rows(spark):
    training_rows = [
        (doc_id, synthetic_text(doc_id, doc_id % 4 == 0)) for doc_id in range(400)
    ] + [(400, None), (None, "x"), (1, "y")]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (400, 0),
        (0, 1),
        (None, 1),
        (2, None),
        (999, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, training_rows), "toxic"),
        with_conflicting_columns(labels(spark, label_rows), "text"),
    )
    toxic_texts = [
        synthetic_text(1000, True),
        " ".join([synthetic_text(1001, True)] * 20_000),
    ]
    clean_texts = [*EDGE_CASE_TEXTS, synthetic_text(1002, False), "twice", "twice"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in toxic_texts + clean_texts]), "score"
    )
    assert all(0 <= score <= 1 for score in values(model.score(docs_df), "score"))
    filtered_df = model.drop_toxic(docs_df)
    assert values(filtered_df, "text") == [None, *sorted(clean_texts[1:])]
    assert filtered_df.columns == docs_df.columns and conflicting_columns_preserved(
        filtered_df
    )
    assert model.score(docs_df.limit(0)).collect() == []


def test_single_class_training_data_produces_zero_scores(spark):
    docs_df = documents(spark, [(1, "idiot"), (2, "fine")])
    assert values(
        fit_toxicity(docs_df, labels(spark, [(1, 1)])).score(docs_df), "score"
    ) == [0, 0]


def test_lexicons_retain_all_predictive_terms_regardless_of_count_or_length(spark):
    injected_terms = [f"z{digits_to_letters(number)}" for number in range(12_000)] + [
        "q",
        "y" * 500,
    ]
    examples = []
    for doc_id in range(2_000):
        doc_terms = (
            injected_terms[doc_id // 20 :: 100]
            if doc_id % 4 == 0
            else injected_terms[doc_id : doc_id + 2]
        )
        examples.append(
            (
                " ".join([digits_to_letters(doc_id % 97), *doc_terms, *doc_terms[:3]]),
                int(doc_id % 4 == 0),
                doc_id % 3,
            )
        )
    lexicons = learn_lexicons(
        spark.createDataFrame(examples, "text string, label int, fold int"), 3, 0.25
    )
    for held_out_fold, lexicon in enumerate(lexicons):
        expected = reference_lexicon(
            [example for example in examples if example[2] != held_out_fold], 0.25
        )
        assert dict(values(lexicon, "term", "weight")) == pytest.approx(expected)
    assert len(expected) > 20_000 and {"q", "y" * 500} <= expected.keys()


def test_joined_and_broadcast_lexicons_produce_identical_features(spark):
    entries = [
        (f"w{number}", 150, 0.1 + number / 1_000) for number in (2, 6, 8, 9, 26, 268)
    ] + [("grumf~", 5, 0.5)]
    lexicon = materialize(
        spark.createDataFrame(entries, "term string, n_docs bigint, weight double")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(synthetic_text(seed, seed % 2) for seed in range(200)),
        *["you grumfer"] * 120,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "entries"
    ).selectExpr("*", "map(1, 2) AS unhashable")
    broadcast_df, joined_df = (
        with_features(docs_df, lexicon, "text", "found", limit) for limit in (1_000, 0)
    )
    assert values(joined_df, "doc_id", "found") == values(
        broadcast_df, "doc_id", "found"
    )
    assert joined_df.columns == broadcast_df.columns and conflicting_columns_preserved(
        joined_df
    )


@pytest.mark.parametrize("n_rows", [0, 3, 3_000])
def test_calibration_matches_sequential_pool_adjacent_violators(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    rows = [
        (score, int(rng.random() < score**2))
        for score in (rng.integers(-30, 40, n_rows).clip(1) / 40).tolist()
    ]
    pools = []
    for score, label in sorted(
        [(0.0, 0), *rows, (1.0, 1)], key=lambda row: (row[0], -row[1])
    ):
        pools.append(({score}, label, 1))
        while (
            len(pools) > 1
            and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]
        ):
            right, left = pools.pop(), pools.pop()
            pools.append((right[0] | left[0], right[1] + left[1], right[2] + left[2]))
    expected = {
        score: n_toxic / count for scores, n_toxic, count in pools for score in scores
    }
    calibration = fit_calibration(spark.createDataFrame(rows, "raw double, label int"))
    calibrated_df = calibration.transform(
        spark.createDataFrame([(score,) for score in expected], "raw double")
    )
    assert dict(values(calibrated_df)) == pytest.approx(expected)


def test_training_respects_max_training_rows(spark):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", "concat(id, if(id % 2 = 0, ' grumf', ' fine')) AS text"
    )
    doc_freqs = []
    for toxic_remainder, word in enumerate(["grumf", "fine"]):
        labels_df = docs_df.selectExpr(
            "doc_id", f"int(doc_id % 2 = {toxic_remainder}) AS toxic"
        )
        model = fit_toxicity(docs_df, labels_df, max_training_rows=100, n_trees=1)
        doc_freqs += values(model.lexicon.where(f"term = '{word}'"), "n_docs")
    assert sum(doc_freqs) == 100
