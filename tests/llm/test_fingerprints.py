"""Test fingerprints against a pure-Python reference, and similarity estimates against exact Jaccard similarity."""

import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tallyframe.llm.fingerprints import (
    Fingerprinter,
    add_fingerprints,
    fingerprint_to_hex,
)
from tests.builders import values
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
)


def spark_hash(*parts):
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def shingles(text, width=5):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    }


def reference_fingerprint(text, method):
    min_hashes = {}
    for shingle_hash in sorted(
        spark_hash(*shingle) for shingle in shingles(text, method.shingle_words)
    ):
        min_hashes.setdefault(
            (shingle_hash + 2**63) * method.bins // 2**64, shingle_hash
        )

    def get_bin_value(bin_id):
        if bin_id in min_hashes:
            return min_hashes[bin_id]
        bin_bytes = struct.pack("<i", bin_id)
        probes = [
            spark_hash(bin_bytes, struct.pack("<i", attempt)) % method.bins
            for attempt in range(8)
        ]
        probes += sorted(
            min_hashes,
            key=lambda other_bin: spark_hash(bin_bytes, struct.pack("<q", other_bin)),
        )
        return spark_hash(
            bin_bytes,
            struct.pack(
                "<q", next(min_hashes[probe] for probe in probes if probe in min_hashes)
            ),
        )

    packed = sum(
        get_bin_value(bin_id) % 2**method.bits << bin_id * method.bits
        for bin_id in range(method.bins)
    )
    return np.frombuffer(
        packed.to_bytes(method.bins * method.bits // 8, "little"), "<i8"
    ).tolist()


def estimate_similarities(spark, pairs, method):
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number int, one string, other string",
    )
    similarity = method.likeness(
        method.fingerprint(col("one")), method.fingerprint(col("other"))
    )
    return np.array(
        [
            estimate
            for _, estimate in values(df.select("number", similarity.alias("likeness")))
        ]
    )


@pytest.mark.parametrize(
    "method", [Fingerprinter(), Fingerprinter(1, 64, 1), Fingerprinter(3, 8, 32)]
)
def test_fingerprints_match_python_reference(spark, method):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(count, count)) for count in (2, 5, 6, 30, 300, 3_000)),
    ]
    actual = values(
        add_fingerprints(documents(spark, enumerate(texts)), method),
        "doc_id",
        "fingerprint",
    )
    assert actual == [
        (doc_id, reference_fingerprint(text, method))
        for doc_id, text in enumerate(texts)
    ]


# The theoretical standard deviations are 0.032, 0.040 and 0.052. Bin collisions matter more with only a dozen shingles.
@pytest.mark.parametrize(
    ("bits", "n_words", "spread"), [(4, 1_000, 0.04), (4, 12, 0.045), (1, 100, 0.07)]
)
def test_similarity_is_unbiased_for_dense_sparse_and_one_bit_fingerprints(
    spark, bits, n_words, spread
):
    word_lists = [random_words(seed, n_words * 5 // 4) for seed in range(200)]
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[-n_words:])) for words in word_lists
    ]
    left, right = map(shingles, pairs[0])
    estimates = estimate_similarities(spark, pairs, Fingerprinter(bits=bits))
    assert estimates.mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.012
    )
    assert estimates.std() < spread


def test_similarity_is_low_for_distinct_single_shingles_and_one_for_equivalent_texts(
    spark,
):
    distinct_pairs = [(f"a{i}", f"b{i}") for i in range(300)]
    estimates = estimate_similarities(
        spark,
        [(None, " "), ("Two  Words", "two words"), *distinct_pairs],
        Fingerprinter(),
    )
    assert (
        estimates[:2].tolist() == [1, 1]
        and estimates[2:].min() == 0
        and estimates[2:].max() < 0.1
    )


def test_very_long_text_is_not_truncated(spark):
    words = random_words(0, 300_000)
    (estimate,) = estimate_similarities(
        spark, [(" ".join(words), " ".join(words[:150_000]))], Fingerprinter()
    )
    assert estimate == pytest.approx(0.5, abs=0.1)


def test_preserves_rows_without_shuffle_or_python_udf(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "twice"), (1, "twice"), (None, None)]), "fingerprint"
    )
    result = add_fingerprints(docs)
    hex_strings = values(
        result.select(fingerprint_to_hex(col("fingerprint")).alias("hex"))
    )
    assert (
        len(hex_strings) == 3
        and len(set(hex_strings)) == 2
        and all(re.fullmatch("[0-9a-f]{256}", s) for s in hex_strings)
    )
    assert result.columns == docs.columns and conflicting_columns_preserved(result)
    assert add_fingerprints(docs.limit(0)).collect() == []
    plan = physical_plan(
        add_fingerprints(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize("shape", [{"bits": 3}, {"bins": 100}, {"bins": 8}])
def test_rejects_shapes_that_cannot_be_bit_packed(shape):
    with pytest.raises(ValueError):
        Fingerprinter(**shape)
