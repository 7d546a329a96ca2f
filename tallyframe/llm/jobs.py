"""Jobs that run each corpus operator on a directory of tables, returning digests in place of large outputs."""

import zlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    nvl,
    octet_length,
    sha2,
    struct,
    when,
)

from tallyframe.llm import bpe
from tallyframe.llm.boilerplate import drop_boilerplate, extract_host
from tallyframe.llm.embedding_dedup import near_duplicate_vectors
from tallyframe.llm.exact_dedup import exact_duplicates
from tallyframe.llm.html_text import extract_visible_text
from tallyframe.llm.inverted_index import build_index
from tallyframe.llm.joins import deduplicate_by_id
from tallyframe.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.ranked_search import search
from tallyframe.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
)
from tallyframe.llm.sharding import assign_shards
from tallyframe.llm.tasks import flatten_with_offsets
from tallyframe.llm.token_counts import count_tokens
from tallyframe.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from tallyframe.sources.tables import table_path
from tallyframe.workspace import stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 2


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table such as `documents`, `labels`, `pages` or `embeddings` from the `tables` directory."""
    return spark.read.parquet(table_path(tables, name))


def page_texts_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's visible text, dropping lines that appear on more than 10% of its host's pages."""
    pages = read_corpus_table(spark, tables, "pages")
    return drop_boilerplate(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_visible_text("html").alias("text"),
        )
    )


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size, and the SHA-256 of its normalised text."""
    return exact_duplicates(_read_texts(spark, tables))


def packed_pieces(
    spark: SparkSession, tables: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and the CRC-32 of its token ids."""
    chunks = pack_documents(_read_texts(spark, tables), tokenizer_file, SEPARATOR_ID)
    crc = arrow_udf(_compute_checksums, "bigint")("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, tables: str
) -> ToxicityModel:
    """Train a toxicity model on the labels of `docs`, holding out a third of the ids for testing."""
    return fit_toxicity(
        docs, read_corpus_table(spark, tables, "labels").where(~_is_held_out())
    )


@stored
def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and whether it was held out of training."""
    docs = _read_texts(spark, tables)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = train_toxicity_model(spark, docs, tables).score(docs)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, tables: str, n_shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, stored size including a 16-byte header, and the CRC-32 of its text.

    `law` names the balancing strategy, which here is row count. Because an assignment depends on the other documents,
    `grown_shard` is null: the id alone does not determine where a document would go if one more shard were added.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (length(text_bytes).cast("bigint") + 16).alias("size")
    crc = crc32(text_bytes).alias("text_crc32")
    sharded = assign_shards(
        _read_texts(spark, tables).select("doc_id", size, crc), n_shards
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(read_corpus_table(spark, tables, "embeddings"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, plus counts and a SHA-256 of the base-rule spans.

    A base rule's span covers its whole match, so the span of an assignment starts at the variable name.
    """
    docs = _read_texts(spark, tables)
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    counts = {
        f"n_{rule.kind}": count_if(col("kind") == rule.kind) for rule in BASE_RULES
    }
    agg_exprs = {
        **counts,
        "base": _collect_secret_spans(BASE_RULES),
        "spans": _collect_secret_spans(RULES),
    }
    matches = (
        find_secrets(docs, rules)
        .groupBy("doc_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    all_docs = (
        deduplicate_by_id(docs.select("doc_id"), "doc_id")
        .join(matches, "doc_id", "left")
        .fillna(0)
        .fillna("")
    )
    return all_docs.select(
        "doc_id", *counts, sha2("base", 256).alias("base_sha256"), "spans"
    )


def encoding_digests(
    spark: SparkSession, tables: str, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    return bpe.encode_and_decode(_read_texts(spark, tables), tokenizer_file).select(
        "doc_id",
        (length("id_bytes") / 4).cast("bigint").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity of at least 0.8 on four-word shingles."""
    return mark_near_duplicates(
        _read_texts(spark, tables), SimilarityConfig(shingle_words=4)
    )


def document_token_counts(
    spark: SparkSession,
    tables: str,
    tokenizer_file: str = BYTE_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    n_bytes = nvl(octet_length("text"), lit(0)).cast("bigint")
    counts = count_tokens(
        _read_texts(spark, tables).withColumn("n_bytes", n_bytes), tokenizer_file
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


@stored
def benchmark_matches(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Return the top `k` documents for each item in the `benchmark` table: the likeliest sources of contamination."""
    return search(
        build_index(_read_texts(spark, tables)),
        read_corpus_table(spark, tables, "benchmark"),
        k,
        key="item_id",
    )


def _read_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _compute_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian uint32."""
    ids, offsets = flatten_with_offsets(lists)
    values = ids.to_numpy().astype("<u4")
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def _collect_secret_spans(rules: Sequence[SecretRule]) -> Column:
    """Aggregate the spans matched by `rules` into a comma-separated string, sorted by start offset, then rule order."""
    rule_order = array_position(lit([rule.kind for rule in rules]), col("kind"))
    span = struct(
        "start",
        rule_order.alias("order"),
        concat_ws(":", "kind", "start", "end").alias("label"),
    )
    return array_join(
        array_sort(collect_list(when(rule_order > 0, span)))["label"], ","
    )
