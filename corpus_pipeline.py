"""Turn raw documents into packed training sequences: filter, deduplicate, mask secrets and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns. Null text is treated as empty, and empty input produces empty output. From the second stage
on, rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`. Long texts are never truncated;
processing one can take up to about 25 times its size in memory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.exact_dedup import drop_exact_duplicates
from tallyframe.llm.jobs import (
    SEPARATOR_ID,
    WORD_TOKENIZER,
    read_corpus_table,
    train_toxicity_model,
)
from tallyframe.llm.near_dedup import drop_near_duplicates
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.secret_scan import mask_secrets
from tallyframe.workspace import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    return train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`, if present, for the modified documents."""
    return mask_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its token ids."""
    return pack_documents(docs, WORD_TOKENIZER, SEPARATOR_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


@stored
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Outputs are written to the shared directory, and only the final one is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage)(spark, docs, sf_dir)
    return docs
