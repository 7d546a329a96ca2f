"""Tests for secret scanning against a brute-force regex scan. All credentials are synthetic test data."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm.jobs import secret_spans
from tallyframe.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tallyframe.llm.trigrams import search, build_trigram_index, build_trigram_query
from tests.builders import add_table_file, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    sample_texts,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
FAKE_SECRET_TEXTS = [
    f"👩 é TOKEN = \"{HEX}\" and Api_Key':'AKIA{'X' * 16}' x{HEX[:23]}x{HEX[:24]}",
    "secret=token: abcdefgh password=short passwd:longer",
    f"AKIA{'X' * 15} akia{'X' * 16} AKIAAKIA{'X' * 12} toKen=abcdefgh",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} sk_live_{'x' * 20} AIza{'x' * 35} Bearer {'x' * 25}",
    f"eyJ{'x' * 9}.eyJ{'x' * 9}.{'x' * 9} https://user:made-up@example.org/",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
]


def scan(text, rules=RULES, whole=()):
    matches = [
        (match, rule)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.A)
    ]
    valid_matches = [
        (match, rule)
        for match, rule in matches
        if len(match[rule.group]) >= rule.min_length
    ]
    spans = [
        (rule.kind, *match.span(0 if rule in whole else rule.group))
        for match, rule in valid_matches
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text):
    if isinstance(query, str):
        return query.encode() in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        RULES[3].pattern,
        r"ab(cd|e)+fgh?",
        r"(?:ab){2,}x[yz]{1,2}",
        r"é(abc|d.efg)\d[a-c]xy",
    ],
)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert matches_query(
        query,
        data.draw(
            st.from_regex(
                re.compile(pattern, re.A), alphabet=st.characters(max_codepoint=255)
            )
        ),
    )
    assert not matches_query(query, "plain words")


@pytest.mark.parametrize(
    "pattern",
    [r"[0-9a-f]{24,}", r"abc|x", r"(abc)?d", r"[^a]bc", r"\p{L}abc", r"[a-c&&[^b]]xy"],
)
def test_patterns_without_mandatory_trigrams_have_no_query(pattern):
    assert build_trigram_query(pattern) is None


def test_index_search_returns_documents_containing_query_trigrams(spark):
    rows = [
        (-70, "an ABCd"),
        (-1, "bcd abc"),
        (0, "abc"),
        (63, "xyz"),
        (2**40, "éxyz abcd"),
        (5, None),
        (6, "ab"),
    ]
    queries = {
        "first": build_trigram_query("abcd"),
        "second": build_trigram_query("xyz|uvw"),
    }
    index = build_trigram_index(
        documents(spark, rows).toDF("id", "text"), {"abc", "bcd", "xyz", "uvw"}
    )
    expected = [
        (-70, ["first"]),
        (-1, ["first"]),
        (63, ["second"]),
        (2**40, ["first", "second"]),
    ]
    assert values(search(index, queries)) == expected


def test_find_secrets_matches_brute_force_for_every_rule(spark):
    texts = [
        *FAKE_SECRET_TEXTS,
        *EDGE_CASE_TEXTS,
        "é filler token=abcdef " * 30_000,
        "f" * 1_000_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]),
        "kind",
        "start",
    )
    expected = sorted(
        (doc_id, *span) for doc_id, text in enumerate(texts) for span in scan(text)
    )
    assert {span[1] for span in expected} == {rule.kind for rule in RULES}
    assert values(find_secrets(docs_df)) == expected
    assert find_secrets(docs_df.limit(0)).collect() == []


def test_job_returns_spans_for_every_document(spark, sample_tables):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in sorted(sample_texts(sample_tables).items()):
        counts = [len(scan(text, [rule])) for rule in BASE_RULES]
        digest = hashlib.sha256(
            serialize_spans(scan(text, BASE_RULES, whole=BASE_RULES)).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *counts, digest, serialize_spans(scan(text, whole=BASE_RULES)))
        )
    assert values(secret_spans(spark, sample_tables)) == expected


def test_assignment_span_includes_key_and_min_length_applies_only_to_value(
    spark, tmp_path
):
    texts = [f"👩 Token = '{HEX}'", "password=short", None]
    tables_dir = add_table_file(
        tmp_path, "documents", pa.table({"doc_id": [0, 1, 2], "text": texts})
    )
    spans = "assign:2:43,hex:11:43"
    digest, empty_digest = (
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in (spans, "")
    )
    expected = [
        (0, 1, 0, 1, digest, spans),
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, ""),
    ]
    assert values(secret_spans(spark, tables_dir)) == expected


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        f"{HEX} é token={HEX}x{HEX}! end",
        "clean",
        None,
        f"AKIA{'X' * 16}{HEX[10:]}00",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)).selectExpr("*", "7L AS n_chars"), "tail"
    )
    masked_df = mask_secrets(docs_df, mask="#", length="n_chars")
    expected = [(0, "# é token=#! end", 16), (1, "clean", 7), (2, None, 7), (3, "#", 1)]
    assert values(masked_df, "doc_id", "text", "n_chars") == expected
    assert masked_df.dtypes == docs_df.dtypes and conflicting_columns_preserved(
        masked_df
    )


def test_rejects_duplicate_rule_kinds(spark):
    with pytest.raises(ValueError, match="kind"):
        find_secrets(
            documents(spark, []), [SecretRule("key", "abc"), SecretRule("key", "xyz")]
        )


def test_masking_supports_string_ids(spark):
    rows = [
        ("007", "token=made-up-value"),
        ("7", "plain words"),
        ("page-8", f"{HEX}, passwd: made-up-too"),
    ]
    masked_df = mask_secrets(
        spark.createDataFrame(rows, "url string, body string"),
        mask="#",
        key="url",
        text="body",
    )
    assert values(masked_df) == [
        ("007", "token=#"),
        ("7", "plain words"),
        ("page-8", "#, passwd: #"),
    ]


def test_masking_handles_many_secrets_and_varying_offsets(spark):
    texts = [
        f"{HEX} 👩é.txt\r\n" * 50_000,
        *(f"{'👩' * offset}{HEX}{'é' * (offset % 3)}" for offset in range(600)),
    ]
    masked_df = mask_secrets(documents(spark, enumerate(texts)), mask="#")
    assert [
        text == texts[doc_id].replace(HEX, "#") for doc_id, text in values(masked_df)
    ] == [True] * len(texts)
