"""Small synthetic corpora and reference implementations for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyframe.llm.vocabulary import read_tokenizer

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id row count salt hot bitmap number length group tile root digest position weight range lines line page names "
    "gaps features label prediction probability tokens a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "a",
    "It's  they'll   we've\n\n\n end. ",
    "x  y  z 　 \u0085w, v  ",
    "a  <|endoftext|>  b<|endoftext|><|startoftext|> <|endoftext <|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ é ́a İß 漢字かな 👩‍👩‍👧 ١٢٣ \U0001e4d0",
    "nul\x00byte \x1c\x1f \x0b\x0c 3.14,15... a,.'s,'t",
    "=" * 3000 + "a" * 3001,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with `doc_id` and `text` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def conflicting_columns_preserved(result: DataFrame) -> bool:
    """Return whether the `CONFLICTING_COLUMNS` added by `with_conflicting_columns` are unchanged."""
    return {row[name] for row in result.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def random_words(seed: int, count: int, vocab_size: int = 10**9) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=count)
    ]


def sample_texts(tables: str) -> dict[int, str]:
    """Return the texts in the `documents` table, keyed by `doc_id`."""
    table = pq.read_table(f"{tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(
    tokenizer_file: str, texts: Sequence[str | None]
) -> list[list[int]]:
    """Encode each text with the `tokenizers` library and return the token ids."""
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
