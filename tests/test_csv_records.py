"""Tests for multiline CSV records, with Python's `csv` module as the reference. Malformed files are synthetic."""

import csv
import io
import random

import pytest

from tallyframe.plans.raw_files import load_confirmed_cases
from tallyframe.schemas import STRING, schema
from tallyframe.session import preferring
from tallyframe.sources import csv_records
from tallyframe.sources.csv_lines import RawCsv
from tallyframe.sources.csv_records import merge_multiline_records
from tests.builders import january, values

HEADER = ["one", "two\nlines", "three"]


def joined(spark, files, lines_per_split, **options):
    """Return each file's merged records, simulating an input split every `lines_per_split` lines."""
    rows = [
        (
            file_id,
            line_number // lines_per_split,
            10_000 * file_id + line_number,
            f"{line}\n",
        )
        for file_id, text in enumerate(files)
        for line_number, line in enumerate(text.split("\n"))
    ]
    lines_df = spark.createDataFrame(
        rows, "file_id bigint, split_start bigint, line_id bigint, line_text string"
    )
    records = values(
        merge_multiline_records(lines_df, **options), "file_id", "line_id", "line_text"
    )
    assert len({record[1] for record in records}) == len(records)
    return [
        [text[:-1] for record_file_id, _, text in records if record_file_id == file_id]
        for file_id in range(len(files))
    ]


def records_by_python(text):
    lines = text.split("\n")
    reader = csv.reader(f"{line}\n" for line in lines)
    record_ends = [reader.line_num for _ in reader]
    return [
        "\n".join(lines[start:end])
        for start, end in zip([0, *record_ends], record_ends)
    ]


@pytest.mark.parametrize("lines_per_split", [1, 4, 1_000])
def test_record_boundaries_match_python_csv_with_unescaped_quotes(
    spark, lines_per_split
):
    files = [
        "".join(random.Random(seed).choices('a,"\n', k=120)) + '\nx"'
        for seed in range(60)
    ] + ["no\nquotes"]
    assert joined(spark, files, lines_per_split) == list(map(records_by_python, files))


@pytest.mark.parametrize("lines_per_split", [2, 1_000])
def test_unterminated_or_oversized_records_are_not_merged(spark, lines_per_split):
    unterminated = 'a\n"b\nc"\n"d\ne\nf\ng'
    oversized = 'a\n"runaway\nquote\nends\nhere"\n"b\nc"'
    assert joined(
        spark, [unterminated, oversized], lines_per_split, max_record_bytes=20
    ) == [
        ["a", '"b\nc"', '"d', "e", "f", "g"],
        ["a", '"runaway', "quote", "ends", 'here"', '"b\nc"'],
    ]


def test_only_lines_near_split_boundaries_are_shuffled(spark, monkeypatch):
    shuffled_counts = []
    original_pieces = csv_records._pieces
    monkeypatch.setattr(
        csv_records,
        "_pieces",
        lambda df: shuffled_counts.append(df.count()) or original_pieces(df),
    )
    records = [f'{i},"a,\nb,\nc"' if i % 3 else "plain" for i in range(3_000)]
    assert joined(spark, ["\n".join(records)], 1_000) == [records]
    assert sum(shuffled_counts) < 200


@pytest.mark.parametrize("lines_per_batch", [1, 7])
def test_records_are_independent_of_arrow_batch_size(spark, lines_per_batch):
    files = [
        "".join(random.Random(seed).choices('a,"\n', k=300)) + '\nx"'
        for seed in range(30)
    ]
    with preferring(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_batch)}
    ):
        assert joined(spark, files, 30) == list(map(records_by_python, files))


@pytest.mark.parametrize(
    ("by_url", "split_bytes"), [(False, 170), (False, 1 << 20), (True, 333)]
)
def test_field_values_are_preserved_across_input_splits(
    spark, tmp_path, by_url, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = ["é", "word", " ", ",", '"', "\n", "\r\n", "\r"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in HEADER]
        for _ in range(120)
    ]
    rows.insert(50, ["before", "one,two,three\n" * 60, "after"])
    paths = [tmp_path / "a+b c.csv", tmp_path / "marked.csv", tmp_path / "old.csv"]
    for path, line_ending, encoding in zip(
        paths, ["\n", "\r\n", "\r"], ["utf-8", "utf-8-sig", "utf-8"]
    ):
        csv.writer(
            text := io.StringIO(newline=""), lineterminator=line_ending
        ).writerows([HEADER, *rows])
        path.write_bytes(text.getvalue().encode(encoding))
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        if by_url:
            raw_csv = RawCsv.from_urls(
                spark, [path.as_uri() for path in paths], "any", split_bytes
            )
        else:
            raw_csv = RawCsv.from_paths(spark, [str(tmp_path)], "any")
    valid_df, rejected_df = raw_csv.parse(schema(**dict.fromkeys(HEADER, STRING)))
    expected = sorted((path.name, *row) for path in paths for row in rows)
    assert values(valid_df.fillna(""), "file_name", *HEADER) == expected
    assert rejected_df.isEmpty()


def test_wide_and_daily_files_load_into_one_long_table(spark, tmp_path):
    (tmp_path / "cases.csv").write_bytes(
        b'Admin2,Combined_Key,1/2/21,1/1/21\nA,"A,\nUS",,1\nB,"B,\nUS",x,2\n'
    )
    (tmp_path / "01-03-2021.csv").write_bytes(
        b"Confirmed,Combined_Key\r\n" + b'3,"C,\r\nD"\r\n' * 2
    )
    urls = [(tmp_path / name).as_uri() for name in ("cases.csv", "01-03-2021.csv")]
    output_dir = f"{tmp_path}/out"
    assert values(load_confirmed_cases(spark, urls[0], urls, output_dir)) == [
        ("cases", january(1), None, None, "A", "A,\nUS", 1),
        ("cases", january(2), None, None, "A", "A,\nUS", None),
        *[("world", january(3), None, None, None, "C,\r\nD", 3)] * 2,
    ]
    assert values(
        spark.read.parquet(f"{output_dir}/quarantine_confirmed"), "line_text"
    ) == ['B,"B,\nUS",x,2']
