"""Test exact deduplication."""

import hashlib
import re
from collections import defaultdict

from tallyframe.llm import jobs, jobs_sql
from tallyframe.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    sample_texts,
    with_conflicting_columns,
)

LONG_TEXT = "long text " * 200_000
ROWS = [
    (9, "a b"),
    (4, "a\t\r\n b"),
    (5, "a\x0bb"),
    (6, " a b"),
    (7, "a b"),
    (8, "A b"),
    (2, None),
    (3, ""),
    (1, "\n"),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
    (13, LONG_TEXT + " x"),
    (4, "a\t\r\n b"),
    (None, "a b"),
]


def test_job_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, jobs_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(jobs.exact_duplicate_groups(spark, sample_tables), expected)


def test_job_matches_python_reference(spark, sample_tables):
    groups = defaultdict(list)
    for doc_id, text in sorted(sample_texts(sample_tables).items()):
        groups[re.sub(rb"\s+", b" ", text.encode())].append(doc_id)
    digests = {text: hashlib.sha256(text).hexdigest() for text in groups}
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], digests[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert values(jobs.exact_duplicate_groups(spark, sample_tables)) == sorted(expected)


def test_collapses_only_ascii_whitespace_and_compares_full_text(spark):
    marked = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS), "keep_id", "kept")
    ).drop("text")
    groups = [[1], [2, 3], [4, 5, 9], [6], [7], [8], [11, 13], [12]]
    expected = sorted(
        (doc_id, group[0], len(group), doc_id == group[0])
        for group in groups
        for doc_id in group
    )
    assert values(marked, "doc_id", "keep_id", "group_size", "kept") == expected
    assert conflicting_columns_preserved(marked)


def test_keeps_one_unmodified_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "keep_id")
    deduplicated = drop_exact_duplicates(docs)
    assert values(deduplicated, "doc_id", "text") == [
        (doc_id, dict(ROWS)[doc_id]) for doc_id in (1, 2, 4, 6, 7, 8, 11, 12)
    ]
    assert deduplicated.columns == docs.columns and conflicting_columns_preserved(
        deduplicated
    )


def test_handles_skewed_duplicates_and_empty_input(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 2, 'same', string(id)) AS text"
    )
    sizes = mark_exact_duplicates(docs).groupBy("group_size", "kept").count()
    assert values(sizes) == [(1, True, 4_000), (2_000, False, 1_999), (2_000, True, 1)]
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
