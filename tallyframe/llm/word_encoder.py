"""Encoding of individual words to token ids, for tokenizers that never merge across word boundaries."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyframe.llm.vocabulary import to_byte_symbols

_PLAIN_WORD_PATTERN = r"\A[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# Config of a lowercasing word tokenizer, under which a plain word becomes a single pre-token of its lowercased letters.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class WordEncoder:
    """Encodes each word independently.

    Normalization and pre-tokenization cost more than the BPE merges, so they are skipped when their result is known.
    """

    def __init__(self, tokenizer: Tokenizer, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._tokenizer = tokenizer
        self.skips_preparation = (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and all(
                set(token["content"]) & set(string.punctuation)
                for token in config["added_tokens"]
            )
        )

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word."""
        if not self.skips_preparation:
            return self._encode_any(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        token_ids = pa.concat_arrays(
            [
                self._encode_any(words.filter(~is_plain)),
                self._merge(words.filter(is_plain)),
            ]
        )
        return token_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_any(self, words: pa.StringArray) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))

    def _merge(self, plain_words: pa.StringArray) -> pa.ListArray:
        trimmed = pc.ascii_ltrim_whitespace(plain_words).to_numpy(zero_copy_only=False)
        pre_tokens = to_byte_symbols(",".join(trimmed).lower()).split(",")[
            : len(plain_words)
        ]
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in pre_tokens],
            pa.list_(pa.int32()),
        )
