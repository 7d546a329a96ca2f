"""Test the join helpers shared by all operators."""

from tallyframe.llm.joins import (
    bloom_inner_join,
    deduplicate_by_id,
    split_by_bloom_filter,
    bloom_anti_join,
)
from tests.builders import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


def test_keeps_one_row_per_non_null_id(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)],
        )
    )
    deduplicated = deduplicate_by_id(docs, "doc_id")
    assert values(deduplicated, "doc_id", "text") == [(1, "b"), (2, "c"), (3, None)]
    assert conflicting_columns_preserved(deduplicated)


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    df = spark.range(-20_000, 20_000)
    keys = spark.range(-20_000, 20_000, 10)
    assert 4_000 <= split_by_bloom_filter(df, keys, "id")[0].count() < 5_000
    assert values(bloom_inner_join(df, keys, "id")) == list(range(-20_000, 20_000, 10))
    assert values(bloom_anti_join(df, keys, "id")) == [
        key for key in range(-20_000, 20_000) if key % 10
    ]


def test_int_and_bigint_join_keys_match(spark):
    int_df = spark.range(20).selectExpr("int(id) AS id")
    bigint_df = spark.range(10).union(spark.range(2**40, 2**40 + 1))
    assert (
        values(bloom_inner_join(int_df, bigint_df, "id"))
        == values(bloom_inner_join(bigint_df, int_df, "id"))
        == list(range(10))
    )
    assert values(bloom_anti_join(int_df, bigint_df, "id")) == list(range(10, 20))
