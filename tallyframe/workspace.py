"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import ARROW_BATCH_CONF, preferring
from tallyframe.sources.filesystem import ManagedFolder, own_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Parameters = ParamSpec("Parameters")

# DataFrames materialized so far in the innermost `scratch_steps` block, with their folders.
_materialized_steps: ContextVar[list[tuple[DataFrame, ManagedFolder]]] = ContextVar(
    "steps"
)


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's shared folder."""
    return f"{_scratch_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back.

    This truncates the lineage, makes repeated reads deterministic, and gives Spark accurate size statistics.
    """
    folder = ManagedFolder(
        rows.sparkSession, _scratch_folder(rows.sparkSession), "step-"
    )
    materialized = _written(rows.sparkSession, rows, folder.path)
    _materialized_steps.get([]).append((materialized, folder))
    return materialized


@contextmanager
def scratch_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the DataFrames materialized in the block on exit, except those passed to the yielded function.

    That function materializes its argument if needed and returns the materialized DataFrame. If the block raises,
    everything it materialized is deleted.
    """
    steps, retained, has_succeeded = [], [], False

    def retain(rows: DataFrame) -> DataFrame:
        retained.append(
            rows
            if any(materialized is rows for materialized, _ in steps)
            else materialize(rows)
        )
        return retained[-1]

    token = _materialized_steps.set(steps)
    try:
        yield retain
        has_succeeded = True
    finally:
        _materialized_steps.reset(token)
        for materialized, folder in steps:
            if has_succeeded and any(materialized is rows for rows in retained):
                _materialized_steps.get([]).append((materialized, folder))
            else:
                folder.remove()


def stored(
    function: Callable[Parameters, DataFrame],
) -> Callable[Parameters, DataFrame]:
    """Decorate a function to materialize its result and then delete any intermediate results it materialized."""

    @wraps(function)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> DataFrame:
        with scratch_steps() as retain:
            return retain(function(*args, **kwargs))

    return wrapper


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block. The copy is bound to `spark`, whichever session owns `rows`."""
    parent = _scratch_folder(spark)
    with own_folder(spark, parent, "copy-") as name:
        yield _written(spark, rows, f"{parent}/{name}/rows")


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with preferring(rows.sparkSession, ARROW_BATCH_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark)}/tallyframe"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_temp_folder()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
    )


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyframe-")
