"""Tests for ranked search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm import jobs, jobs_sql
from tallyframe.llm.inverted_index import InvertedIndex, build_index
from tallyframe.llm.ranked_search import PostingList, accumulate_scores, search
from tallyframe.session import preferring
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)


def terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(texts, queries, k=10):
    counts_by_doc = {
        doc_id: counts for doc_id, text in enumerate(texts) if (counts := terms(text))
    }
    doc_freqs = Counter(term for counts in counts_by_doc.values() for term in counts)
    total_terms = sum(map(Counter.total, counts_by_doc.values()))
    idf = {
        term: math.floor(1000 * math.log((2 * len(counts_by_doc) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(query_counts, counts):
        length_norm = 25 + 75 * counts.total() * len(counts_by_doc) // total_terms
        matched_terms = [
            (term, counts[term]) for term in query_counts.keys() & counts.keys()
        ]
        return sum(
            query_counts[term]
            * idf[term]
            * (10**9 * tf // (1000 * tf + 8 * length_norm))
            for term, tf in matched_terms
        )

    rows = []
    for query_id, query_counts in enumerate(map(terms, queries)):
        top_k = sorted(
            (-score(query_counts, counts), doc_id)
            for doc_id, counts in counts_by_doc.items()
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def make_queries_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


def skewed_text(seed, n_terms):
    return " ".join(
        random.Random(seed).choices(
            [f"t{n}" for n in range(400)], [1 / n for n in range(1, 401)], k=n_terms
        )
    )


def make_term_list(impacts, weight=1):
    doc_ids = sorted(impacts)
    return PostingList(
        np.array(doc_ids),
        np.array([impacts[doc_id] for doc_id in doc_ids]),
        weight,
        weight * max(impacts.values()),
    )


def test_job_matches_reference_sql(spark, sample_tables):
    assert_same_rows(
        jobs.benchmark_matches(spark, sample_tables),
        run_sql(sample_tables, jobs_sql.BENCHMARK_MATCHES),
    )


@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 6), min_size=1), max_size=7
    ),
    st.integers(1, 4),
)
def test_candidates_have_exact_scores_and_include_top_k_with_ties(postings, k):
    scores = sum(map(Counter, postings), Counter())
    candidates = dict(
        zip(
            *accumulate_scores([make_term_list(impacts) for impacts in postings], 12, k)
        )
    )
    kth_score = min(sorted(scores.values())[-k:], default=0)
    assert (
        {
            doc_id: score for doc_id, score in scores.items() if score >= kth_score
        }.items()
        <= candidates.items()
        <= scores.items()
    )


def test_common_term_creates_no_accumulators_below_top_k_threshold():
    rare_postings = make_term_list({3: 5, 4: 6, 9: 1}, weight=10)
    common_postings = make_term_list(dict.fromkeys(range(1_000), 7))
    assert dict(
        zip(*accumulate_scores([rare_postings, common_postings], 1_000, k=2))
    ) == {3: 57, 4: 67}


@pytest.mark.parametrize(
    ("k", "shard_bytes", "block_terms"), [(10, 1 << 20, 1_000), (3, 3_000, 40)]
)
def test_search_with_many_ties_matches_brute_force_across_shard_and_block_sizes(
    spark, k, shard_bytes, block_terms
):
    texts = [
        skewed_text(doc_id, 5 + doc_id % 90) if doc_id % 3 else "t1 t300 t399"
        for doc_id in range(600)
    ]
    queries = [skewed_text(-n_terms, n_terms) for n_terms in range(1, 30)] + [
        "T399, t300 t300"
    ]
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        index = build_index(
            documents(spark, reversed(list(enumerate(texts)))).coalesce(3), shard_bytes
        )
    result_df = search(
        index, make_queries_df(spark, enumerate(queries)), k, block_terms=block_terms
    )
    assert values(result_df) == brute_force_search(texts, queries, k)
    assert (index.documents.count() > 20) == (shard_bytes == 3_000)


def test_handles_edge_case_documents_and_queries(spark):
    long_text = " ".join(random_words(0, 300_000, 5_000))
    texts = [*EDGE_CASE_TEXTS, f"{long_text} last", "É_é`A~b\x7fc", "!?"]
    queries = [*EDGE_CASE_TEXTS, long_text, "last", "é", "unknown"]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (4, "a"), (None, "a last")]),
        "term",
        "shard",
    )
    queries_df = with_conflicting_columns(
        make_queries_df(spark, [*enumerate(queries), (4, "a"), (None, "a")]),
        "query",
        "rank",
        "score",
    )
    assert values(search(build_index(docs_df), queries_df)) == brute_force_search(
        texts, queries
    )


def test_returns_no_rows_without_documents_terms_or_queries(spark):
    for doc_rows, query_rows in [
        ([], [(1, "a")]),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], []),
    ]:
        assert (
            search(
                build_index(documents(spark, doc_rows)),
                make_queries_df(spark, query_rows),
            ).collect()
            == []
        )


def test_saved_index_with_string_ids_supports_source_documents_as_queries(
    spark, tmp_path
):
    docs_df = spark.createDataFrame(
        [("b", "x y"), ("a", "x y"), ("c", "z")], "url string, body string"
    )
    build_index(docs_df, key="url", text="body").rows.write.parquet(
        str(tmp_path / "index")
    )
    index = InvertedIndex(spark.read.parquet(str(tmp_path / "index")), "url")
    result_df = search(index, docs_df, k=1, key="url", text="body")
    assert values(result_df, "query_url", "url") == [("a", "a"), ("b", "a"), ("c", "c")]
