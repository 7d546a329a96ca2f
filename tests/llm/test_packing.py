"""Tests for sequence packing, verified by reassembling the packed pieces."""

import struct
import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm.hilbert import hilbert_keys
from tallyframe.llm.jobs import WORD_TOKENIZER, packed_pieces
from tallyframe.llm.packing import DocumentEncoder, pack_documents, assemble_sequences
from tallyframe.llm.vocabulary import read_tokenizer
from tallyframe.llm.word_encoder import WordEncoder
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    sample_texts,
    with_conflicting_columns,
)


def assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return position


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    return Tokenizer.from_str(tokenizer_json), DocumentEncoder(tokenizer_json, 2)


@given(
    text=st.lists(
        st.sampled_from([*" \n,.'sΣ́ ", "<|endoftext|>"]) | st.text(max_size=3)
    ).map("".join)
)
def test_per_word_tokenization_matches_full_text_tokenization(encoders, text):
    reference_tokenizer, encoder = encoders
    tokens = encoder.encode(pa.array([text]))[0]["tokens"].as_py()
    assert np.frombuffer(tokens, "<u2").tolist() == [
        *reference_tokenizer.encode(text).ids,
        2,
    ]


@pytest.mark.parametrize("variation", [None, "no normalizer", "added word"])
def test_plain_words_skip_preprocessing_only_when_token_ids_are_unaffected(variation):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    if variation == "no normalizer":
        reference_tokenizer.normalizer = None
    elif variation == "added word":
        reference_tokenizer.add_tokens(["ab"])
    characters = [chr(code) for code in range(0x100)]
    words = [f"{first}{second}" for first in characters for second in characters]
    words += [
        f"{space}Straß{last}" for space in ("", " ", "\n", "  ") for last in characters
    ]
    encoder = WordEncoder(reference_tokenizer, reference_tokenizer.to_str())
    assert encoder.skips_preparation == (variation is None)
    assert encoder(pa.array(words)).to_pylist() == [
        reference_tokenizer.encode(word).ids for word in words
    ]


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_each_sample_token_is_packed_exactly_once(spark, sample_tables):
    texts = sample_texts(sample_tables)
    token_ids = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(
            texts, reference_token_ids(WORD_TOKENIZER, list(texts.values()))
        )
    }
    pieces = (
        packed_pieces(spark, sample_tables).orderBy("sequence_id", "offset").collect()
    )
    assert assert_contiguous(pieces, 4096) == sum(map(len, token_ids.values()))
    assert all(
        (a.curve_key, a.doc_id) <= (b.curve_key, b.doc_id) for a, b in pairwise(pieces)
    )
    doc_offsets = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        piece_tokens = token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "A very long text, indeed. " * 20_000, "copy", "copy"]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (4, "a"), (None, "nameless")])
    )
    pieces_df = pack_documents(
        docs_df, WORD_TOKENIZER, separator_id=70_000, sequence_length=1000
    )
    pieces = pieces_df.collect()
    sequences = assemble_sequences(pieces_df, -1, 1000).orderBy("sequence_id").collect()
    total_tokens = assert_contiguous(pieces, 1000)
    stream = [token for sequence in sequences for token in sequence.input_ids]
    assert stream[total_tokens:] == [-1] * (-total_tokens % 1000)
    start_offsets = {
        piece.doc_id: 1000 * piece.sequence_id + piece.offset
        for piece in pieces
        if piece.start == 0
    }
    expected = [[*ids, 70_000] for ids in reference_token_ids(WORD_TOKENIZER, texts)]
    assert [
        stream[start_offsets[doc_id] :][: len(ids)]
        for doc_id, ids in enumerate(expected)
    ] == expected
    assert total_tokens == sum(map(len, expected))


def test_packing_clusters_documents_by_topic(spark):
    topics = [
        "cat dog horse cow sheep",
        "red green blue black white",
        "one two three four five",
    ]
    rng = np.random.default_rng(0)
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(rng.choice(topics[doc_id % 3].split(), 200)))
            for doc_id in range(150)
        ],
    )
    ordered_rows = values(
        pack_documents(docs_df, WORD_TOKENIZER, 2).where("start = 0"),
        "sequence_id",
        "offset",
        "doc_id",
    )
    assert sum(a[2] % 3 != b[2] % 3 for a, b in pairwise(ordered_rows)) < 12


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(spark):
    assert (
        len(
            assemble_sequences(
                pack_documents(documents(spark, [(1, "a b c")]), WORD_TOKENIZER, 2), 0
            )
            .first()
            .input_ids
        )
        == 4
    )
    assert pack_documents(documents(spark, []), WORD_TOKENIZER, 2).collect() == []
