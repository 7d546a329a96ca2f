"""Test sketches against their theoretical properties, and near-duplicate detection against brute-force comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from tallyframe.llm import jobs, jobs_sql, setsketch
from tallyframe.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tallyframe.llm.prefix_filter import candidate_groups
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    reference_connected_components,
    random_words,
    with_conflicting_columns,
)


def hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def brute_force_dedup(texts, width=5):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 180 * len(sets[a] & sets[b]) >= 80 * (len(sets[a]) + len(sets[b]))
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(sets)
    ]


def replace_random_words(words, seed, n_edits):
    edit_positions = set(
        np.random.default_rng(seed).integers(0, len(words), n_edits).tolist()
    )
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


@pytest.mark.parametrize("count", [1, 30, 5_000])
def test_merged_sketches_equal_sketch_of_union(count):
    elements = hashes(0, count)
    sketches = (
        setsketch.sketch(subset, 160)
        for subset in (elements[: count * 2 // 3], elements[count // 3 :])
    )
    assert (setsketch.merge(*sketches) == setsketch.sketch(elements, 160)).all()


@pytest.mark.parametrize(
    ("common", "only_first", "only_second"),
    [(800, 100, 100), (4, 1, 0), (300, 50, 650)],
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(
    common, only_first, only_second
):
    jaccard = common / (common + only_first + only_second)
    match_rates = []
    estimates = []
    for seed in range(200):
        elements = hashes(seed, only_first + common + only_second)
        first = elements[: only_first + common]
        second = elements[only_first:]
        first_sketch = setsketch.sketch(first, 160)
        second_sketch = setsketch.sketch(second, 160)
        match_rates.append((first_sketch == second_sketch).mean())
        estimates.extend(
            setsketch.estimate_similarity(
                first_sketch, len(first), second_sketch[None], np.array([len(second)])
            )
        )
    assert (np.mean(match_rates), np.mean(estimates)) == pytest.approx(
        (jaccard, jaccard), abs=0.012
    )
    assert (
        np.std(estimates)
        <= 1.02 * np.std(match_rates)
        < 1.2 * np.sqrt(jaccard * (1 - jaccard) / 160)
    )


def test_job_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, jobs_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_rows(jobs.near_duplicate_components(spark, sample_tables), expected)


def test_groups_spanning_many_tiles_match_brute_force(spark):
    first, second, chain = (random_words(seed, 300) for seed in range(3))
    texts = [
        replace_random_words(first[:200], seed, 1 + seed % 7) for seed in range(150)
    ]
    texts += [
        replace_random_words(second[:120], 200 + seed, 2) for seed in range(90)
    ] + [" ".join(second[:120])]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)] + [
        texts[7]
    ] * 120
    expected = brute_force_dedup(texts)
    assert 3 < sum(row[3] for row in expected) < 100
    assert (
        values(
            mark_near_duplicates(
                documents(spark, enumerate(texts)), SimilarityConfig(tile_rows=16)
            )
        )
        == expected
    )


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    long_doc = random_words(0, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\n words ",
        "two words too",
        "É",
        "é",
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[40_000:]),
        " ".join(long_doc[:200_000]),
    ]
    texts += [
        " ".join(random_words(seed, 104)[:n_words])
        for seed in range(1, 41)
        for n_words in (104, 83 + seed % 2)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (4, "a"), (None, "a")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert values(deduplicated, "doc_id") == [
        doc_id for doc_id, *_, is_kept in brute_force_dedup(texts) if is_kept
    ]
    assert deduplicated.columns == docs.columns and conflicting_columns_preserved(
        deduplicated.drop("text")
    )


def test_empty_input_has_no_components(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_finds_all_injected_duplicates_among_templated_texts(spark):
    template = random_words(0, 160)
    word_lists = [
        template + random_words(seed, 22 + seed % 40) for seed in range(1, 500)
    ]
    texts = [" ".join(words) for words in word_lists] + [
        replace_random_words(words, seed, seed % 9)
        for seed, words in enumerate(word_lists[::7])
    ]
    texts += [" ".join(template + random_words(999, 14))]
    expected = brute_force_dedup(texts, width=4)
    assert 400 < sum(row[3] for row in expected) < 500
    assert (
        values(
            mark_near_duplicates(
                documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
            )
        )
        == expected
    )


def find_duplicate_groups(sets, threshold=0.8):
    groups = candidate_groups(
        sets.withColumn("tile", col("id") % 7), threshold
    ).groupBy("group")
    return values(groups.agg(sort_array(collect_list("id")).alias("ids")), "ids")


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_all_similar_sets_share_a_candidate_group(spark, threshold):
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.5, rng.integers(1, 25)).tolist()) for _ in range(900)]
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) / len(left | right) >= threshold
    }
    df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "id bigint, elements array<bigint>"
    )
    candidate_pairs = {
        pair
        for group in find_duplicate_groups(df, threshold)
        for pair in combinations(group, 2)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs


@pytest.mark.parametrize("n_sets", [1_000, 4_000])
def test_shared_template_and_its_excerpts_add_no_comparisons(spark, n_sets):
    suffix_expr = "transform(sequence(1, 25), place -> xxhash64(if(id % 10 = 1, id - 1, id), place))"
    sets = spark.range(n_sets).selectExpr(
        "id", f"concat(sequence(1L, 160L), {suffix_expr}) AS elements"
    )
    excerpts = spark.range(2).selectExpr(
        "-1 - id", "sequence(80 * id + 1, 80 * id + 80)"
    )
    compared_groups = [
        group for group in find_duplicate_groups(sets.union(excerpts)) if len(group) > 1
    ]
    assert compared_groups == [
        [first_id, first_id + 1] for first_id in range(0, n_sets, 10)
    ]
