"""Dictionary-encoded words for batches of texts, so that per-word values are computed once per distinct word."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.llm.tasks import (
    to_binary_array,
    get_bytes_and_offsets,
    flatten_with_offsets,
)

_ASCII_SPACE = b" \t\n\v\f\r"
_ASCII_LETTERS = bytes(range(ord("A"), ord("Z") + 1)) + bytes(
    range(ord("a"), ord("z") + 1)
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_CACHE_BYTES = 32 << 20
_WORD_BATCH_SIZE = 8_192


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    def per_text(self, values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        """Aggregate `values` by text, given one value per word occurrence in order. A text with no words gets 0."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        aggregated = agg_func.reduceat(values, self.bounds[non_empty])
        result = np.zeros(len(self.bounds) - 1, aggregated.dtype)
        result[non_empty] = aggregated
        return result

    def as_lists(self) -> pa.ListArray:
        """Return one list of words per text."""
        return pa.ListArray.from_arrays(self.bounds, self.distinct.take(self.codes))


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    words, offsets = flatten_with_offsets(pc.ascii_split_whitespace(texts))
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_positions = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def split_for_tokenizer(texts: pa.StringArray, special_tokens: Sequence[str]) -> Words:
    """Split texts losslessly at boundaries where a tokenizer that separates words from punctuation also splits.

    Splits fall before the last whitespace character preceding a word, and between a letter and a comma or full stop.
    Whitespace before a special token is tokenized as if the text ended there, so it is not split.
    """
    data, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
    non_word_bytes = (
        _ASCII_SPACE
        + _UNICODE_SPACE_LEAD_BYTES
        + bytes(token.encode()[0] for token in special_tokens)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] <= ord(" "))
    is_boundary[spaces] = _bytes_isin(data[spaces], _ASCII_SPACE) & ~_bytes_isin(
        data[1:][spaces], non_word_bytes
    )
    # Do not split at a text's trailing whitespace: the next byte belongs to a different text.
    is_boundary[text_offsets[1:] - 1] = False
    for punct in set(",.").difference(*special_tokens):
        before_punct = np.flatnonzero(data[1:] == ord(punct))
        is_boundary[before_punct + 1] = _bytes_isin(data[before_punct], _ASCII_LETTERS)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _bytes_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]


class WordCache:
    """Caches `compute` results per word. When full, evicts the newest entries, as words seen first tend to be common."""

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.StringArray) -> pa.Array:
        """Return the value for each of `distinct_words`, computing only the cache misses."""
        input_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_values = [
            self._compute(new_words.slice(start, _WORD_BATCH_SIZE))
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        ]
        self._words, self._values = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._values, *new_values])
        result = self._values.take(cache_indices)
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            n_retained = len(self._words) * 3 // 4
            self._words, self._values = self._words.slice(
                0, n_retained
            ), self._values.slice(0, n_retained)
        return result


def concat_word_lists(words: Words, word_lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-word lists of each text in order. `word_lists` has one list per distinct word."""
    ordered_lists = word_lists.take(words.codes)
    return pa.ListArray.from_arrays(
        ordered_lists.offsets.take(words.bounds), ordered_lists.values
    )
