"""Detect and mask credentials, using a trigram index as a prefilter to skip most rules for most documents."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    nvl,
    posexplode,
    regexp_extract_all,
    rlike,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyframe.llm.joins import (
    bloom_inner_join,
    deduplicate_by_id,
    split_by_bloom_filter,
)
from tallyframe.llm.trigrams import (
    Query,
    search,
    build_trigram_index,
    build_trigram_query,
)
from tallyframe.workspace import materialize

# Spark locates a character by scanning from the start of the string, so text is masked in short chunks.
_CHUNK_CHARS = 256


class SecretRule(NamedTuple):
    """A regex rule that captures a secret in `group`. The group must end the match, and matches must be non-empty.

    A match whose secret is shorter than `min_length` characters is discarded but still consumes its input. The reported
    span covers the secret, or the entire match (such as a key-value pair) if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}KEY-----",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/=-]+)", 1, 20),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 3),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per secret with the document id, `kind`, and 0-based `start` and `end` offsets in code points.

    Each rule finds its leftmost non-overlapping matches; matches from different rules may overlap. A rule runs only on
    documents containing its required trigrams, or on all documents if it has none. Null and empty texts produce no
    matches. Long texts are scanned in full, using several times their size in memory. Rows with a null id are dropped,
    and documents are deduplicated by id.
    """
    texts = deduplicate_by_id(
        docs.select(col(key).alias("id"), col(text).alias("text")), "id"
    )
    return _find_secret_spans(texts, rules).withColumnRenamed("id", key)


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "<redacted>",
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace every secret in `docs` with `mask`. Overlapping or adjacent secrets are merged into a single mask.

    If `length` names a column, it is updated with the new character count for modified rows. Rows without secrets,
    including those with null text, are unchanged. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    docs = deduplicate_by_id(docs, key)
    secrets = _find_secret_spans(
        docs.select(col(key).alias("id"), col(text).alias("text")), rules
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = col("covered").isNull() | (col("covered") < col("start"))
    gap = when(
        follows_gap,
        struct(nvl("covered", lit(0)).alias("begin"), col("start").alias("end")),
    )
    by_document = secrets.withColumn(
        "covered", F.max("end").over(preceding_window)
    ).groupBy("id")
    edits = materialize(
        by_document.agg(
            array_sort(collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
        )
    )

    candidate_docs, clean_docs = split_by_bloom_filter(
        docs.select(col(key).alias("id"), struct("*").alias("row")), edits, "id"
    )
    chunks = regexp_extract_all(col("row")[text], lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    gap_texts = transform(
        "gaps", lambda gap: _chunked_substring(gap["begin"], gap["end"])
    )
    masked_text = array_join(
        array_append(
            gap_texts, _chunked_substring(col("tail"), size("chunks") * _CHUNK_CHARS)
        ),
        mask,
    )
    masked_docs = (
        candidate_docs.join(edits, "id", "left")
        .withColumn("chunks", chunks)
        .select("row", masked_text.alias("masked"))
    )
    updated_row = col("row").withField(text, col("masked"))
    if length:
        updated_row = updated_row.withField(
            length, F.length("masked").cast(docs.schema[length].dataType)
        )
    output_row = when(col("masked").isNull(), col("row")).otherwise(updated_row)
    return (
        clean_docs.select("row").union(masked_docs.select(output_row)).select("row.*")
    )


def _chunked_substring(start: Column, end: Column) -> Column:
    """Return the substring [`start`, `end`) of the text stored in the `chunks` column."""
    first_chunk, last_chunk = (
        floor(position / _CHUNK_CHARS).cast("int") for position in (start, end)
    )
    overlapping_chunks = transform(
        sequence(first_chunk, last_chunk), lambda i: get("chunks", i)
    )
    return substring(
        array_join(overlapping_chunks, ""),
        (start % _CHUNK_CHARS + 1).cast("int"),
        (end - start).cast("int"),
    )


def _find_secret_spans(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError(
            "There must be at least one rule, and each needs a kind of its own."
        )
    indexed_queries = {kind: query for kind, query in queries.items() if query}
    scans = []
    if indexed_queries:
        scans.append(_candidates(texts, indexed_queries))
    if unindexed_kinds := [kind for kind in queries if kind not in indexed_queries]:
        scans.append(texts.withColumn("names", lit(unindexed_kinds)))
    rule_matches = array(
        *(
            struct(lit(rule.kind).alias("kind"), _match_rule(rule).alias("matches"))
            for rule in rules
        )
    )
    scan_results = reduce(DataFrame.union, scans).select("id", inline(rule_matches))
    matches = scan_results.select(
        "id", "kind", posexplode("matches").alias("number", "match")
    )
    end = F.sum("match.advance").over(
        Window.partitionBy("id", "kind").orderBy("number")
    )
    spans = matches.select("id", "kind", "match.length", end.alias("end")).where(
        col("length").isNotNull()
    )
    return spans.select(
        "id", "kind", (col("end") - col("length")).alias("start"), "end"
    )


def _candidates(texts: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the texts that match at least one trigram query, with the matching query names in `names`."""
    # Postings require integer ids, so other types are hashed. A collision only adds a false-positive candidate.
    has_integer_id = isinstance(texts.schema["id"].dataType, IntegralType)
    keyed_texts = texts.withColumn(
        "number", col("id") if has_integer_id else xxhash64("id")
    )
    trigrams = set().union(*(query.trigrams() for query in queries.values()))
    index = build_trigram_index(
        keyed_texts.select(col("number").alias("id"), "text"), trigrams
    )
    hits = materialize(search(index, queries).withColumnRenamed("id", "number"))
    return bloom_inner_join(keyed_texts, hits, "number").select("id", "text", "names")


def _match_rule(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the previous match's end, and its span `length` (null if discarded)."""
    pattern = lit(rule.pattern)

    def measure_match(match: Column) -> Column:
        gap_len, match_len, secret_len = (
            F.length(match[part]) for part in ("gap", "whole", "secret")
        )
        length = when(
            secret_len >= rule.min_length, match_len if rule.whole_match else secret_len
        )
        return struct((gap_len + match_len).alias("advance"), length.alias("length"))

    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    return when(
        array_contains("names", rule.kind) & rlike("text", pattern),
        transform(parts, measure_match),
    )
