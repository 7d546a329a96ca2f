"""A Spark data source that reads text lines from URLs, splitting large files into byte ranges read in parallel."""

import bz2
import gzip
import json
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPResponse
from posixpath import splitext
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tallyframe.sources.remote import open_url

RANGE_BYTES = 64 << 20

_CHUNK_BYTES = 1 << 20
_MAX_CONCURRENT_PROBES = 16
_DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}


def read_url_lines(
    spark: SparkSession,
    urls: Sequence[str],
    range_bytes: int = RANGE_BYTES,
    skip_absent: bool = False,
) -> DataFrame:
    """Read each LF-delimited line as `line_text`, with its URL as `file_id` and its range offset as `split_start`.

    Each task requests its own byte range, so a retry fetches only that range. A file is streamed by a single task if
    it is compressed or its server does not support range requests. The job fails if a file is modified or truncated
    during the read, or if it is missing and `skip_absent` is false.
    """
    spark.dataSource.register(UrlLinesDataSource)
    options = {
        "urls": json.dumps(list(urls)),
        "range_bytes": range_bytes,
        "skip_absent": skip_absent,
    }
    return spark.read.format(UrlLinesDataSource.name()).options(**options).load()


@dataclass
class ByteRange(InputPartition):
    """An input partition for the lines that begin at byte offsets [`start`, `stop`) in one `version` of a file."""

    url: str
    version: str | None
    size: int | None
    start: int = 0
    stop: int = sys.maxsize

    def chunks(self) -> Iterator[bytes]:
        """Yield the lines in this range in chunks of about one megabyte."""
        # Start one byte early to detect whether a line begins exactly at the range boundary.
        offset = max(self.start - 1, 0)
        with self._open_at(offset) as response:
            stream = _DECOMPRESSORS.get(
                _get_extension(self.url), lambda raw_stream: raw_stream
            )(response)
            offset += len(stream.readline()) if self.start else 0
            while offset < self.stop:
                chunk = (
                    stream.read(min(_CHUNK_BYTES, self.stop - offset) - 1)
                    + stream.readline()
                )
                is_eof, end = not chunk.endswith(b"\n"), offset + len(chunk)
                if is_eof and self.size not in (None, end):
                    raise OSError(f"{self.url} ended after {end} of {self.size} bytes.")
                if chunk:
                    yield chunk if offset else chunk.removeprefix(BOM_UTF8)
                offset = self.stop if is_eof else end

    def _open_at(self, offset: int) -> HTTPResponse:
        response = _open_at_offset(self.url, offset)
        if response is None:
            raise FileNotFoundError(self.url)
        if _get_version(response) != self.version or (
            offset and not _supports_ranges(response)
        ):
            response.close()
            raise OSError(f"{self.url} changed while it was being read.")
        if response.seekable():
            response.seek(offset)
        return response


def plan_byte_ranges(
    url: str, range_bytes: int, skip_absent: bool = False
) -> list[ByteRange]:
    """Return byte ranges covering the current version of the file at `url`. Only the response headers are read."""
    try:
        response = _open_at_offset(url, 0)
    except HTTPError as error:
        if error.code == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE:
            return []
        raise
    if response is None:
        if skip_absent:
            return []
        raise FileNotFoundError(url)
    with response:
        version = _get_version(response)
        length = response.headers.get("Content-Length")
        supports_ranges = _supports_ranges(response)
    size = (
        None if length is None or _get_extension(url) in _DECOMPRESSORS else int(length)
    )
    if size is None or not supports_ranges:
        return [ByteRange(url, version, size)]
    return [
        ByteRange(url, version, size, start, start + range_bytes)
        for start in range(0, size, range_bytes)
    ]


class UrlLinesDataSource(DataSource):
    """The `url_lines` data source. Its options are the JSON-encoded arguments of `read_url_lines`."""

    @classmethod
    def name(cls) -> str:
        return "url_lines"

    def schema(self) -> str:
        return "file_id string, split_start bigint, line_text string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _RangeReader(
            **{name: json.loads(value) for name, value in self.options.items()}
        )


@dataclass
class _RangeReader(DataSourceReader):
    urls: Sequence[str]
    range_bytes: int = RANGE_BYTES
    skip_absent: bool = False

    def partitions(self) -> list[ByteRange]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_PROBES) as pool:
            ranges_per_file = pool.map(
                lambda url: plan_byte_ranges(url, self.range_bytes, self.skip_absent),
                dict.fromkeys(self.urls),
            )
            return [byte_range for ranges in ranges_per_file for byte_range in ranges]

    def read(self, partition: ByteRange | None) -> Iterator[pa.RecordBatch]:
        # Spark still runs one task when there are no partitions.
        for chunk in partition.chunks() if partition else ():
            lines = pa.array(
                chunk.decode(errors="replace").removesuffix("\n").split("\n"),
                pa.string(),
            )
            metadata_columns = [
                pa.repeat(value, len(lines))
                for value in (partition.url, partition.start)
            ]
            yield pa.record_batch(
                [*metadata_columns, lines], ["file_id", "split_start", "line_text"]
            )


def _open_at_offset(url: str, offset: int) -> HTTPResponse | None:
    return open_url(Request(url, headers={"Range": f"bytes={offset}-"}))


def _supports_ranges(response: HTTPResponse) -> bool:
    return response.status == HTTPStatus.PARTIAL_CONTENT or response.seekable()


def _get_version(response: HTTPResponse) -> str | None:
    return response.headers.get("ETag") or response.headers.get("Last-Modified")


def _get_extension(url: str) -> str:
    return splitext(urlsplit(url).path)[1]
