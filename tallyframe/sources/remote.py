"""Download published files to a landing directory on the executors."""

from collections.abc import Iterator
from http import HTTPStatus
from http.client import HTTPResponse
from posixpath import dirname
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen
from uuid import uuid4

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe.sources.filesystem import full_uri
from tallyframe.workspace import materialize

DOWNLOADED_SCHEMES = ("http", "https")

_CHUNK_BYTES = 1 << 20
_TIMEOUT_SECONDS = 60


def fetch_files(requests_df: DataFrame, url_pattern: str, landing: str) -> DataFrame:
    """Download one file per row of `requests_df`, unchanged, to `<landing>/<feed>/<file_name>`.

    `url_pattern` contains the placeholders `{feed}` and `{file_name}`. The result has those two columns plus `found`,
    `n_lines` and `n_bytes`. A missing file is reported as not found; any other error fails the job.
    """
    spark = requests_df.sparkSession
    landing_uri = full_uri(spark, landing).replace("s3a://", "s3://", 1)

    def download_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = FileSystem.from_uri(landing_uri)
        for batch in batches:
            sizes = [
                download(
                    url_pattern.format(feed=feed, file_name=name),
                    fs,
                    f"{root}/{feed}/{name}",
                )
                for feed, name in zip(batch["feed"], batch["file_name"])
            ]
            yield batch.join(
                pd.DataFrame(sizes, batch.index, ["n_lines", "n_bytes"], dtype="Int64")
            )

    repartitioned_df = requests_df.select("feed", "file_name").repartition(
        spark.sparkContext.defaultParallelism
    )
    # Materialize eagerly so that later actions on the result never repeat the downloads.
    downloads_df = materialize(
        repartitioned_df.mapInPandas(
            download_batches,
            "feed string, file_name string, n_lines bigint, n_bytes bigint",
        )
    )
    return downloads_df.select(
        "feed",
        "file_name",
        col("n_bytes").isNotNull().alias("found"),
        "n_lines",
        "n_bytes",
    )


def download(
    url: str, fs: FileSystem, target_path: str
) -> tuple[int | None, int | None]:
    """Download `url` to `target_path` and return its line and byte counts, or (None, None) if it does not exist."""
    response = open_url(url)
    if response is None:
        return None, None
    # Spark ignores dot-prefixed files, so readers never see a partial download.
    temp_path = f"{dirname(target_path)}/.{uuid4().hex}.part"
    fs.create_dir(dirname(target_path))
    n_lines = n_bytes = 0
    has_unterminated_line = False
    with response, fs.open_output_stream(temp_path, compression=None) as sink:
        while chunk := response.read(_CHUNK_BYTES):
            sink.write(chunk)
            n_lines += chunk.count(b"\n")
            n_bytes += len(chunk)
            has_unterminated_line = not chunk.endswith(b"\n")
    content_length = response.headers.get("Content-Length")
    if content_length is not None and int(content_length) != n_bytes:
        fs.delete_file(temp_path)
        raise OSError(f"{url} ended after {n_bytes} of {content_length} bytes.")
    fs.move(temp_path, target_path)
    return n_lines + has_unterminated_line, n_bytes


def open_url(url: str | Request) -> HTTPResponse | None:
    """Open `url` and return the response, or None if the file does not exist. Any other error is raised."""
    try:
        return urlopen(url, timeout=_TIMEOUT_SECONDS)
    except HTTPError as error:
        if error.code == HTTPStatus.NOT_FOUND:
            return None
        raise
    except URLError as error:
        if isinstance(error.reason, FileNotFoundError):
            return None
        raise
