"""Tests for token encoding, decoding and counting against the `tokenizers` library."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyframe.llm import bpe, jobs
from tallyframe.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyframe.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tallyframe.llm.vocabulary import ByteVocabulary, read_tokenizer
from tallyframe.llm.words import WordCache
from tests.builders import values
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    reference_token_ids,
    sample_texts,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [*" \n\t,.'sTé1  <", "  ", "'ll", "<|endoftext|>"]
) | st.text(max_size=3)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    counter = TokenCounter(
        tokenizer_json, find_single_token_strings(ByteVocabulary(tokenizer_json))
    )
    return (
        Tokenizer.from_str(tokenizer_json),
        bpe.PrefixEncoder(tokenizer_json),
        counter,
    )


def small_tokenizer(merges):
    tokens = dict.fromkeys(
        [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    )
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@settings(max_examples=500)
@given(texts=st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=4))
def test_token_ids_and_counts_match_reference_tokenizer(encoders, texts):
    reference_tokenizer, encoder, counter = encoders
    expected = [reference_tokenizer.encode(text).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("seed", range(20))
def test_handles_overlapping_merges_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        if (
            len(merged_token := "".join(pair := tuple(rng.choices(tokens, k=2)))) < 7
            and merged_token not in tokens
        ):
            tokens.append(merged_token)
            merges.append(pair)
    reference_tokenizer = small_tokenizer(merges)
    texts = tokens + [
        "".join(rng.choices("aab", k=rng.randrange(30))) for _ in range(200)
    ]
    expected = [reference_tokenizer.encode(text).ids for text in texts]
    assert (
        bpe.PrefixEncoder(reference_tokenizer.to_str())
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )


def test_single_token_strings_exclude_unreachable_vocabulary_entries():
    tokenizer_json = small_tokenizer([("a", "b"), ("b", "c"), ("a", "bc")]).to_str()
    single_token_strings = find_single_token_strings(ByteVocabulary(tokenizer_json))
    assert {"ab", "bc"} <= single_token_strings and "abc" not in single_token_strings
    assert TokenCounter(tokenizer_json, single_token_strings).count(
        pa.array(["abc", "bc"])
    ).to_pylist() == [2, 1]


def test_encodes_decodes_and_counts_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "A very long text, indeed.\n" * 40_000, "twice", "twice"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "decoded", "n_tokens"
    )
    result_df = count_tokens(
        bpe.decode(bpe.encode(docs_df, BYTE_TOKENIZER), BYTE_TOKENIZER), BYTE_TOKENIZER
    ).coalesce(1)
    expected = [
        (ids, text or "", len(ids))
        for text, ids in zip(texts, reference_token_ids(BYTE_TOKENIZER, texts))
    ]
    assert values(result_df, "ids", "decoded", "n_tokens") == sorted(expected)
    assert conflicting_columns_preserved(result_df.drop("ids", "decoded", "n_tokens"))
    assert (
        count_tokens(
            bpe.encode(docs_df.limit(0), BYTE_TOKENIZER), BYTE_TOKENIZER
        ).collect()
        == []
    )


def test_encode_and_decode_round_trips_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A very long text, indeed.\n" * 200_000,
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "id_bytes", "decoded"
    ).coalesce(1)
    result_df = bpe.encode_and_decode(docs_df, BYTE_TOKENIZER)
    expected_ids = reference_token_ids(BYTE_TOKENIZER, texts)
    expected = [
        (struct.pack(f"<{len(ids)}I", *ids), text or "")
        for text, ids in zip(texts, expected_ids)
    ]
    assert values(result_df, "id_bytes", "decoded") == sorted(expected)
    assert result_df.columns == docs_df.columns and conflicting_columns_preserved(
        result_df.drop("id_bytes", "decoded")
    )
    assert bpe.encode_and_decode(docs_df.limit(0), BYTE_TOKENIZER).collect() == []


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    spark, encoders
):
    id_lists = [
        [],
        [50256, 64],
        [99_999, 65],
        *(random.Random(seed).choices(range(300), k=9) for seed in range(50)),
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    ).coalesce(1)
    expected = [encoders[0].decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(ids_df, BYTE_TOKENIZER).collect()] == [
        *expected,
        "",
        "",
    ]


def test_jobs_match_reference_tokenizer(spark, sample_tables):
    texts = sample_texts(sample_tables)
    rows = sorted(
        zip(
            texts,
            map(str.encode, texts.values()),
            reference_token_ids(BYTE_TOKENIZER, list(texts.values())),
        )
    )

    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    digests_df = jobs.encoding_digests(spark, sample_tables)
    assert physical_plan(digests_df).count("ArrowEvalPython") == 1
    assert values(digests_df) == [
        (
            doc_id,
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(text_bytes),
        )
        for doc_id, text_bytes, ids in rows
    ]
    expected_counts = [
        (doc_id, len(text_bytes), len(ids), len(ids) > 512)
        for doc_id, text_bytes, ids in rows
    ]
    assert values(jobs.document_token_counts(spark, sample_tables)) == expected_counts


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(read_tokenizer(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="comes before"):
        ByteVocabulary(small_tokenizer([("ab", "c"), ("a", "b")]).to_str())


def test_full_cache_retains_earliest_entries_and_returns_correct_results():
    cache_misses = []

    def double_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word * 2 for word in words.to_pylist()], pa.string())

    cache = WordCache(double_words, max_bytes=500)
    for start in range(0, 300, 30):
        words = ["the", *map(str, range(start, start + 40))]
        assert cache(pa.array(words)).to_pylist() == [word * 2 for word in words]
    assert cache_misses.count("the") == 1 and cache_misses.count("275") == 2
