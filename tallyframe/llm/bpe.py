"""Byte-pair encoding (BPE) and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that the
pair's concatenated text encodes to that same pair. Each prefix therefore has a unique last token: the one ending at
that position that is compatible with the last token of the preceding prefix. Merges are never applied explicitly.
"""

import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe.llm.tasks import (
    to_binary_array,
    get_bytes_and_offsets,
    apply_batch_udf,
    flatten_with_offsets,
    cache_per_worker,
)
from tallyframe.llm.vocabulary import ByteVocabulary, read_tokenizer
from tallyframe.llm.words import WordCache, concat_word_lists, split_for_tokenizer

_PAIR_CACHE_SIZE = 1 << 17


def encode(
    docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Tokenize `text` with a byte-level BPE tokenizer and add the token ids as the `ids` column.

    Special tokens in the text map to their ids; none are added automatically. Null or empty text produces no ids.
    Long texts are not truncated and need about 15 times their size in memory.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, PrefixEncoder, _load_tokenizer_definition(tokenizer_file)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts)

    return docs.withColumn(ids, apply_batch_udf(encode_batch, "array<int>", text))


def decode(
    df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded"
) -> DataFrame:
    """Decode `ids`, including special tokens, and add the result as the `text` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    get_decoder = cache_per_worker(
        df.sparkSession, Decoder, _load_tokenizer_definition(tokenizer_file)
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return df.withColumn(text, apply_batch_udf(decode_batch, "string", ids))


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add `id_bytes` (token ids packed as little-endian uint32) and `decoded` (the round-tripped text).

    Equivalent to calling `encode` and then `decode`, including for null, empty and very long texts, but avoids a
    second Python worker per task.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        PrefixEncoder,
        definition := _load_tokenizer_definition(tokenizer_file),
    )
    get_decoder = cache_per_worker(docs.sparkSession, Decoder, definition)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_with_offsets(id_lists := get_encoder().encode(texts))
        fields = [
            to_binary_array(ids.to_numpy().astype("<u4"), offsets),
            get_decoder().decode(id_lists),
        ]
        return pa.StructArray.from_arrays(fields, ["id_bytes", "decoded"])

    result_struct = apply_batch_udf(
        round_trip_batch, "id_bytes binary, decoded string", text
    )
    fields = {name: col("decoded")[name] for name in ("id_bytes", "decoded")}
    return docs.withColumn("decoded", result_struct).withColumns(fields)


def _load_tokenizer_definition(tokenizer_file: str) -> str:
    """Load and validate the tokenizer definition so unsupported types fail on the driver rather than in a task."""
    return ByteVocabulary(read_tokenizer(tokenizer_file)).definition


class Decoder:
    """Decodes batches of token id lists inside a task."""

    def __init__(self, definition: str):
        self._spellings = pa.array([*ByteVocabulary(definition).token_bytes(), b""])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        tokens, offsets = flatten_with_offsets(id_lists)
        unk_id = len(self._spellings) - 1
        ids = tokens.fill_null(unk_id).to_numpy()
        data, byte_offsets = get_bytes_and_offsets(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        byte_strings = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in byte_strings], pa.string()
        )


class PrefixEncoder:
    """Encodes batches of texts inside a task."""

    def __init__(self, definition: str):
        self._vocabulary = ByteVocabulary(definition)
        ids = self._vocabulary.ids
        self._merge_rank = {
            (ids[left], ids[right]): rank
            for rank, (left, right) in enumerate(self._vocabulary.merges)
        }
        # Maps each reachable token id to the merge that produces it: (rank, left id, right id).
        self._origin = {
            token_id: (-1, token_id, token_id)
            for token, token_id in ids.items()
            if len(token) == 1
        }
        for rank, (left, right) in enumerate(self._vocabulary.merges):
            pair = ids[left], ids[right]
            if all(part_id in self._origin for part_id in pair) and self._stay_apart(
                *pair, rank
            ):
                self._origin[ids[left + right]] = (rank, *pair)
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in ids.items():
            if token_id in self._origin:
                self._suffixes.add_word(token, (token_id, len(token)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = split_for_tokenizer(texts, list(self._vocabulary.special_ids))
        return concat_word_lists(words, self._word_ids(words.distinct))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        pre_tokenized = map(self._vocabulary.pre_tokens, words.to_pylist())
        id_lists = [
            [token_id for piece in word for token_id in self._encode_piece(piece)]
            for word in pre_tokenized
        ]
        return pa.array(id_lists, pa.list_(pa.int32()))

    def _encode_piece(self, piece: str | int) -> list[int]:
        if isinstance(piece, int):
            return [piece]
        last_tokens = [None] * len(piece)
        is_compatible = self._compatible
        for end, match in self._suffixes.iter(piece):
            if last_tokens[end] is None:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens[end] = match
        tokens, end = [], len(piece) - 1
        while end >= 0:
            token, length = last_tokens[end]
            tokens.append(token)
            end -= length
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the boundary between two tokens as they are built.

        Unwinds the merges at the boundary in reverse order. When ranks tie, the leftmost merge takes precedence.
        """
        while self._merge_rank.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
