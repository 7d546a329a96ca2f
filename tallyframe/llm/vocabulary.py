"""Loading and validation of tokenizer files in the JSON format of the `tokenizers` library."""

import json
import os
import re
from pathlib import Path

from tokenizers import pre_tokenizers

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_OF_BYTE = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))
}
_BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in _SYMBOL_OF_BYTE.items()}

# Latin letters after an optional space are always a single pre-token.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def read_tokenizer(path: str) -> str:
    """Return the contents of a tokenizer file. Relative paths are resolved against $TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def to_byte_symbols(text: str) -> str:
    """Map the UTF-8 bytes of `text` to byte-level vocabulary symbols."""
    return text.encode().decode("latin-1").translate(_SYMBOL_OF_BYTE)


class ByteVocabulary:
    """The tokens and merges of a byte-level BPE tokenizer. Raises ValueError for any other tokenizer type."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        model = config["model"]
        self.definition = tokenizer_json
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        _validate_merge_order(self.merges)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def pre_tokens(self, text: str) -> list[str | int]:
        """Split `text` into byte-level pre-tokens, which merges never cross. Special tokens are returned as ids."""
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            return [to_byte_symbols(text)]
        pieces = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                pieces.append(self.special_ids[segment])
            else:
                pieces.extend(
                    piece for piece, _ in self._splitter.pre_tokenize_str(segment)
                )
        return pieces

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id. Unused ids map to empty bytes."""
        bytes_by_id = {
            token_id: token.translate(_BYTE_OF_SYMBOL).encode("latin-1")
            for token, token_id in self.ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in config["added_tokens"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )


def _validate_merge_order(merges: list[tuple[str, str]]) -> None:
    known_tokens = set(map(chr, _BYTE_OF_SYMBOL))
    for left, right in merges:
        if left not in known_tokens or right not in known_tokens:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before the merges that make its parts."
            )
        known_tokens.add(left + right)
