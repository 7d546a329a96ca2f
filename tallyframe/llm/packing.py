"""Pack documents into training sequences, placing similar documents next to each other."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
)
from tokenizers import Tokenizer

from tallyframe.llm.hilbert import hilbert_keys
from tallyframe.llm.joins import deduplicate_by_id
from tallyframe.llm.tasks import (
    to_binary_array,
    get_bytes_and_offsets,
    apply_batch_udf,
    flatten_with_offsets,
    splitmix64,
    cache_per_worker,
)
from tallyframe.llm.vocabulary import read_tokenizer
from tallyframe.llm.word_encoder import WordEncoder
from tallyframe.llm.words import WordCache, concat_word_lists, split_for_tokenizer
from tallyframe.operators.ordering import with_rows_before
from tallyframe.workspace import materialize

_HASHED_FEATURES = 2_048
_CURVE_AXES = 4
_AXIS_BITS = 15

_PROBE_TEXT = "It's a trial,  with 12.5 odd\n\n cuts. Done "


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    separator_id: int,
    sequence_length: int = 4096,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split them into sequences. Only the last may be partial.

    Each document is encoded as its token ids followed by `separator_id`, so a null or empty text is just the separator.
    Its Hilbert key comes from a random projection of its hashed token counts, with ties broken by id. Null ids are
    dropped and rows are deduplicated by id. The tokenizer must never merge across word boundaries. A very long text is
    tokenized in full, needs about 15 times its size in memory, and spans as many sequences as necessary.

    Returns one row per document chunk: the document id, `start` (token offset within the document), `length`, `ids`,
    `doc_tokens`, `sequence_id`, `offset` (within the sequence) and `curve_key`.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    id_type = DocumentEncoder(tokenizer_json, separator_id).id_type
    get_encoder = cache_per_worker(spark, DocumentEncoder, tokenizer_json, separator_id)

    def encode(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts)

    def unpack(token_bytes: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(token_bytes)
        return pa.ListArray.from_arrays(
            offsets // id_type.itemsize, data.view(id_type).astype(np.int32)
        )

    texts = deduplicate_by_id(
        docs.select(col(key).alias("id"), col(text_col).alias("text")), "id"
    )
    encoded = apply_batch_udf(
        encode, "tokens binary, doc_tokens bigint, curve_key bigint", "text"
    )
    encoded_docs = materialize(
        texts.select("id", encoded.alias("encoded")).select("id", "encoded.*")
    )
    # Sort only the lengths, so that the tokens are shuffled just once, in the join with their positions.
    positions = with_rows_before(
        encoded_docs.drop("tokens"), [col("curve_key"), col("id")], col("doc_tokens")
    )
    chunks = _split_at_sequence_boundaries(
        positions.join(encoded_docs.select("id", "tokens").hint("merge"), "id"),
        sequence_length,
    )
    first_byte, n_bytes = (
        (col(name) * id_type.itemsize).cast("int") for name in ("start", "length")
    )
    token_ids = arrow_udf(unpack, "array<int>")(
        substring("tokens", first_byte + 1, n_bytes)
    ).alias("ids")
    metadata_cols = ("doc_tokens", "sequence_id", "offset", "curve_key")
    return chunks.select(
        col("id").alias(key), "start", "length", token_ids, *metadata_cols
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 4096, key: str = "doc_id"
) -> DataFrame:
    """Aggregate `pack_documents` chunks into rows of `sequence_id`, `input_ids`, `n_tokens`, `doc_ids` and `offsets`.

    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", col(key).alias("id"), "ids"))
    ).alias("parts")
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - col("n_tokens"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("parts.ids"), array_repeat(lit(pad_id), pad_length)).alias(
            "input_ids"
        ),
        "n_tokens",
        col("parts.id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _split_at_sequence_boundaries(
    positioned_docs: DataFrame, sequence_length: int
) -> DataFrame:
    """Explode each document into one row per sequence that it overlaps."""

    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    start = col("rows_before")
    end = col("rows_before") + col("doc_tokens")
    chunks = positioned_docs.withColumn(
        "sequence_id",
        explode(sequence(get_sequence_id(start), get_sequence_id(end - 1))),
    )
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest(start, sequence_start)
    chunk_end = least(end, sequence_start + sequence_length)
    return chunks.withColumns(
        {
            "start": chunk_start - start,
            "length": chunk_end - chunk_start,
            "offset": chunk_start - sequence_start,
        }
    )


class DocumentEncoder:
    """Tokenizes batches of texts within a task and computes their Hilbert keys."""

    def __init__(self, tokenizer_json: str, separator_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._word_ids = WordCache(WordEncoder(self._tokenizer, tokenizer_json))
        self._separator_id = separator_id
        vocab_size = max(self._tokenizer.get_vocab_size(), separator_id + 1)
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._feature_of_id = (
            splitmix64(np.arange(vocab_size, dtype=np.uint64)) % _HASHED_FEATURES
        ).astype(np.intp)
        self._projection = np.random.RandomState(0).standard_normal(
            (_CURVE_AXES, _HASHED_FEATURES)
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self._ids(pa.array([_PROBE_TEXT])).to_pylist() != [expected_ids]:
            raise ValueError(
                "This tokenizer gives other ids for a text than for its words."
            )

    def encode(self, texts: pa.StringArray) -> pa.StructArray:
        """Encode each text as `tokens` (ids packed as `id_type` bytes), the token count `doc_tokens` and `curve_key`."""
        raw_ids, raw_offsets = flatten_with_offsets(self._ids(texts))
        token_ids = np.insert(
            raw_ids.to_numpy().astype(self.id_type), raw_offsets[1:], self._separator_id
        )
        offsets = raw_offsets + np.arange(len(raw_offsets))
        points = np.reshape(
            [self._point(token_ids[start:end]) for start, end in pairwise(offsets)],
            (-1, _CURVE_AXES),
        )
        # The projection of a unit vector is roughly standard normal, so tanh spreads it evenly over the grid.
        grid_coords = (np.tanh(0.8 * points) + 1) / 2 * ((1 << _AXIS_BITS) - 1)
        fields = [
            to_binary_array(token_ids, offsets),
            pa.array(np.diff(offsets)),
            pa.array(hilbert_keys(grid_coords, _AXIS_BITS)),
        ]
        return pa.StructArray.from_arrays(fields, ["tokens", "doc_tokens", "curve_key"])

    def _point(self, token_ids: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            self._feature_of_id.take(token_ids), minlength=_HASHED_FEATURES
        )
        return self._projection @ np.sqrt(counts / len(token_ids))

    def _ids(self, texts: pa.StringArray) -> pa.ListArray:
        words = split_for_tokenizer(texts, self._special_tokens)
        return concat_word_lists(words, self._word_ids(words.distinct))
