"""Tests for reading URLs in byte ranges. HTTP responses are mocked, so no port is opened."""

import gzip
import io
from urllib.error import HTTPError

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallyframe.operators.feeds import WORLD_FEED
from tallyframe.plans.publisher import scan_published
from tallyframe.sources import remote
from tallyframe.sources.url_lines import plan_byte_ranges, read_url_lines
from tests.builders import january, values

URL = "https://example.org/file.csv"


class FakeResponse(io.BytesIO):
    def __init__(self, body, status, headers):
        super().__init__(body)
        self.status, self.headers = status, headers

    def seekable(self):
        return False


def mock_urlopen(monkeypatch, body, has_ranges=True, version="first", missing=0):
    def fake_urlopen(request, timeout):
        start = (
            int(request.get_header("Range")[len("bytes=") : -1]) if has_ranges else 0
        )
        if has_ranges and start >= len(body):
            raise HTTPError(request.full_url, 416, "beyond the end", {}, None)
        headers = {"Content-Length": str(len(body) - start), "ETag": version}
        return FakeResponse(
            body[start : len(body) - missing], 206 if has_ranges else 200, headers
        )

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)


def read(byte_ranges):
    return [chunk for byte_range in byte_ranges for chunk in byte_range.chunks()]


@given(st.text("aé\r\n", max_size=40), st.integers(1, 12))
def test_every_line_is_in_exactly_one_range(text, range_bytes):
    with pytest.MonkeyPatch.context() as monkeypatch:
        mock_urlopen(monkeypatch, text.encode())
        chunks = read(plan_byte_ranges(URL, range_bytes))
    assert b"".join(chunks).decode() == text
    assert all(chunk.endswith(b"\n") for chunk in chunks[:-1])


def test_file_is_not_split_without_range_support_or_when_compressed(monkeypatch):
    mock_urlopen(monkeypatch, b"a\nb\nc", has_ranges=False)
    assert read(plan_byte_ranges(URL, 2)) == [b"a\nb\nc"]
    mock_urlopen(monkeypatch, gzip.compress(b"a\nb\nc"))
    assert read(plan_byte_ranges(f"{URL}.gz?signed=1", 2)) == [b"a\nb\nc"]


@pytest.mark.parametrize(
    ("later", "message"),
    [
        ({"version": "second"}, "changed"),
        ({"has_ranges": False}, "changed"),
        ({"missing": 2}, "after 6 of 8"),
    ],
)
def test_read_raises_on_changed_or_truncated_file(monkeypatch, later, message):
    mock_urlopen(monkeypatch, b"a\nb\nc\nd\n")
    byte_ranges = plan_byte_ranges(URL, 4)
    mock_urlopen(monkeypatch, b"a\nb\nc\nd\n", **later)
    with pytest.raises(OSError, match=message):
        read(byte_ranges)


def test_large_file_is_split_across_tasks_and_matches_spark_text_reader(
    spark, tmp_path
):
    path = tmp_path / "large.csv"
    path.write_text(
        "\ufeff" + "\n".join(f"{i},{'é' * (i % 300)}" for i in range(20_000)), "utf-8"
    )
    lines_df = read_url_lines(spark, [path.as_uri()], range_bytes=1_200_000)
    assert values(lines_df, "line_text") == values(spark.read.text(str(path)))
    partition_sizes = values(lines_df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 6 and max(partition_sizes) < 4_100


def test_missing_daily_files_are_skipped_but_other_missing_files_raise(spark, tmp_path):
    (tmp_path / "01-02-2021.csv").write_text("Confirmed\n5\n")

    def scan_confirmed(end_day):
        url_pattern = tmp_path.as_uri() + "/{file_name}"
        return values(
            scan_published(
                spark,
                url_pattern,
                WORLD_FEED,
                january(1),
                january(end_day),
                str(tmp_path),
            ),
            "confirmed",
        )

    assert (scan_confirmed(1), scan_confirmed(3)) == ([], [5])
    with pytest.raises(FileNotFoundError):
        plan_byte_ranges((tmp_path / "absent.csv").as_uri(), 9)
