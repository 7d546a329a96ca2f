"""An inverted index of a corpus, partitioned by document into shards small enough for one task to search."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe.llm.joins import deduplicate_by_id
from tallyframe.llm.tasks import (
    to_binary_array,
    get_bytes_and_offsets,
    slice_batches,
    release_memory,
)
from tallyframe.llm.words import Words, split_words
from tallyframe.workspace import stored

SHARD_BYTES = 32 << 20

# A posting holds a shard-local document index and the term frequency in that document.
POSTING_DTYPE = np.dtype([("doc", "<u4"), ("count", "<u4")])

# Every non-alphanumeric ASCII character is a term separator.
_SEPARATOR_PATTERN = rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(_SEPARATOR_PATTERN, b" ", bytes(range(256))).lower(), np.uint8
)
# Fixed per-document overhead counted towards the shard size, even for empty text.
_BYTES_PER_DOCUMENT = 64


@dataclass(frozen=True)
class InvertedIndex:
    """An inverted index stored as one table that can be saved and reloaded. `key` names the id column in results.

    Each shard has one metadata row with a null term, listing the `ids` and `lengths` of its documents. Every other row
    holds a `term`, its document frequency `n_docs` within the shard, and its `postings` in ascending document order.
    """

    rows: DataFrame
    key: str = "doc_id"

    @property
    def documents(self) -> DataFrame:
        """Document ids and lengths, with one row per shard."""
        return self.rows.where(col("term").isNull()).select("shard", "ids", "lengths")

    @property
    def postings(self) -> DataFrame:
        """Posting lists, with one row per shard and term."""
        return self.rows.where(col("term").isNotNull()).select(
            "shard", "term", "n_docs", "postings"
        )


def build_index(
    docs: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> InvertedIndex:
    """Index every term of every document, in one pass and without a shuffle.

    Each shard covers about `shard_bytes` of text, which bounds the row size even for frequent terms. A longer text is
    indexed in full and needs about 15 times its size in memory. Null or empty text has no terms. Rows with a null id
    are dropped, duplicate ids are indexed once, and other columns are ignored. Empty input gives an empty index.
    """
    return InvertedIndex(
        _build_index_rows(
            docs.select(col(key).alias("id"), col(text).alias("text")), shard_bytes
        ),
        key,
    )


def split_terms(texts: pa.StringArray) -> Words:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z."""
    data, offsets = get_bytes_and_offsets(texts.fill_null(""))
    return split_words(
        to_binary_array(_BYTE_NORMALIZATION_TABLE[data], offsets).view(pa.string())
    )


class _PostingsBatch(NamedTuple):
    """A batch of a shard's documents and their postings. Posting `i` belongs to the term `terms[codes[i]]`."""

    ids: pa.Array
    lengths: np.ndarray
    terms: pa.StringArray
    codes: np.ndarray
    postings: np.ndarray


@stored
def _build_index_rows(texts: DataFrame, shard_bytes: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, parts in enumerate(
            _iter_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from _invert_shard(shard_id, parts).to_batches(1 << 16)
        release_memory()

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"shard bigint, term string, n_docs bigint, postings binary, ids array<{id_type}>, lengths array<bigint>"
    return deduplicate_by_id(texts, "id").mapInArrow(index_partition, schema)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[_PostingsBatch]]:
    parts, n_docs, n_bytes = [], 0, 0
    for batch in slice_batches(batches):
        parts.append(_build_postings(batch, first_doc=n_docs))
        n_docs = n_docs + len(batch)
        n_bytes = n_bytes + batch.nbytes + _BYTES_PER_DOCUMENT * len(batch)
        if n_bytes >= shard_bytes:
            yield parts
            parts, n_docs, n_bytes = [], 0, 0
    if parts:
        yield parts


def _build_postings(batch: pa.RecordBatch, first_doc: int) -> _PostingsBatch:
    terms = split_terms(batch["text"])
    rows = np.arange(len(batch))
    lengths = np.diff(terms.bounds)
    pair_keys, counts = np.unique(
        terms.codes.astype(np.int64) * len(batch) + rows.repeat(lengths),
        return_counts=True,
    )
    codes, doc_indices = np.divmod(pair_keys, len(batch))
    postings = np.rec.fromarrays([first_doc + doc_indices, counts], POSTING_DTYPE)
    # Copy the ids so they do not keep the whole batch in memory.
    return _PostingsBatch(
        batch["id"].take(rows),
        lengths,
        terms.distinct,
        codes.astype(np.int32),
        postings,
    )


def _invert_shard(shard_id: int, parts: Sequence[_PostingsBatch]) -> pa.Table:
    """Merge a shard's postings batches into one row per term plus a metadata row."""
    vocabulary = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    code_maps = np.split(
        vocabulary.indices.to_numpy(), np.cumsum([len(part.terms) for part in parts])
    )
    codes = np.concatenate(
        [code_map[part.codes] for code_map, part in zip(code_maps, parts)]
    )
    postings = np.concatenate([part.postings for part in parts]).take(
        np.argsort(codes, kind="stable")
    )
    n_docs = np.bincount(codes, minlength=len(vocabulary.dictionary))
    term_rows = {
        "shard": np.full(len(n_docs), shard_id),
        "term": vocabulary.dictionary,
        "n_docs": n_docs,
        "postings": to_binary_array(
            postings, np.cumulative_sum(n_docs, include_initial=True)
        ),
    }
    ids = pa.concat_arrays([part.ids for part in parts])
    lengths = np.concatenate([part.lengths for part in parts])
    metadata_row = {
        "shard": [shard_id],
        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
        "lengths": [lengths],
    }
    return pa.concat_tables(
        [pa.table(term_rows).filter(n_docs > 0), pa.table(metadata_row)],
        promote_options="default",
    )
