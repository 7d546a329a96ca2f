"""Token counts that merge only those pre-tokens which are not a token already."""

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyframe.llm.tasks import apply_batch_udf, cache_per_worker
from tallyframe.llm.vocabulary import ByteVocabulary, read_tokenizer
from tallyframe.llm.words import WordCache, split_for_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", count: str = "n_tokens"
) -> DataFrame:
    """Add `count`: the exact number of tokens in each row's whole text under a byte-level BPE tokenizer.

    A special token's string in a text counts as one, and nothing else is added. A null or empty text has 0 tokens.
    A very long one is counted whole, and needs about 15 times its size in memory.
    """
    vocabulary = ByteVocabulary(read_tokenizer(tokenizer_file))
    counter = cache_per_worker(
        docs.sparkSession,
        TokenCounter,
        vocabulary.definition,
        find_single_token_strings(vocabulary),
    )

    def count_texts(texts: pa.Array) -> pa.Array:
        return counter().count(texts)

    return docs.withColumn(count, apply_batch_udf(count_texts, "bigint", text))


def find_single_token_strings(vocabulary: ByteVocabulary) -> frozenset[str]:
    """The vocabulary strings that encode as one token when they stand alone, proven by merging each of them once.

    Being in the vocabulary is not enough, because an earlier merge can take away a part that the token needs.
    """
    model = Tokenizer.from_str(vocabulary.definition).model
    return frozenset(
        token for token in vocabulary.ids if len(model.tokenize(token)) == 1
    )


class TokenCounter:
    """Counts the tokens of batches of texts inside a task."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self._vocabulary = ByteVocabulary(definition)
        self._whole = whole.union(self._vocabulary.special_ids.values())
        self._merge = Tokenizer.from_str(definition).model.tokenize
        self._word_counts = WordCache(self._count_words)

    def count(self, texts: pa.StringArray) -> pa.Int64Array:
        """The number of tokens of each text."""
        words = split_for_tokenizer(texts, list(self._vocabulary.special_ids))
        return pa.array(
            words.per_text(self._word_counts(words.distinct).to_numpy()[words.codes]),
            pa.int64(),
        )

    def _count_words(self, words: pa.StringArray) -> pa.Int32Array:
        pieces = map(self._vocabulary.pre_tokens, words.to_pylist())
        counts = [
            sum(
                1 if piece in self._whole else len(self._merge(piece)) for piece in word
            )
            for word in pieces
        ]
        return pa.array(counts, pa.int32())
