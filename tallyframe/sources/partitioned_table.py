"""A Parquet table that is updated by overwriting whole partitions.

Writes use Spark's dynamic partition overwrite, which is not atomic across partitions: a crash can leave only some of
them replaced. Markers in the table's `_journal` directory tell the next run which writes to replay. Concurrent
writers are not supported.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyframe.operators.relational import join_null_safe
from tallyframe.sources import filesystem
from tallyframe.sources.data_sets import read_data_set, overwrite_partitions


@dataclass(frozen=True)
class Journal:
    """Recovery markers for one kind of write. Successful writes leave no marker, so the journal does not grow."""

    spark: SparkSession
    folder: str

    def recording(self, replay_info: str) -> AbstractContextManager[str]:
        """Mark a write as in progress within a `with` block. `replay_info` tells a later run how to replay it."""
        return filesystem.own_folder(
            self.spark, f"{self.folder}/started", f"{replay_info}."
        )

    def interrupted(self) -> dict[str, str]:
        """Return the replay info of failed writes that have not been replayed yet, keyed by journal entry."""
        started, replayed = (
            filesystem.list_names(self.spark, f"{self.folder}/{status}")
            for status in ("started", "repeated")
        )
        return {
            entry: entry.rpartition(".")[0]
            for entry in started
            if entry not in replayed
        }

    def close(self, entry: str) -> None:
        """Mark an interrupted write as replayed."""
        filesystem.touch(self.spark, f"{self.folder}/repeated/{entry}")


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by `partition`, a non-null, low-cardinality column holding a date or bucket number."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "add_date"

    def partitions(self) -> list[str]:
        """List the values of the non-empty partitions as strings, without reading any data."""
        prefix = f"{self.partition}="
        return [
            name.removeprefix(prefix)
            for name in filesystem.folders_with_data(self.spark, self.path, prefix)
        ]

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return read_data_set(self.spark, self.path, self.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`. This operation is idempotent."""
        overwrite_partitions(df.select(*self.schema.names), self.path, self.partition)

    def replace_exactly(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite like `replace`, and also truncate any of `partitions` that have no rows in `df`."""
        existing_partitions = set(partitions) & set(self.partitions())
        self.replace(df)
        self._empty_absent(existing_partitions, df)

    def seed(self, build_df: Callable[[], DataFrame]) -> None:
        """Initialize a new table from `build_df()`. Skip a previously populated table, even if it is now empty."""
        journal = self.journal("seeds")
        interrupted = journal.interrupted()
        if interrupted or not any(
            "=" in name for name in filesystem.list_names(self.spark, self.path)
        ):
            with journal.recording("seed"):
                self.replace(build_df())
        for entry in interrupted:
            journal.close(entry)

    def merge(
        self, upserts: DataFrame, keys: Sequence[str], deletes: DataFrame | None = None
    ) -> None:
        """Insert or update the rows in `upserts` by `keys`, and delete existing rows that match `deletes`.

        Both inputs need the partition column, and a key must always map to the same partition. Only the affected
        partitions are read and written. The inputs are evaluated several times, so persist or materialize them.
        """
        self.recover()
        key_columns = list(dict.fromkeys([*keys, self.partition]))
        changed_keys_df = upserts.select(*key_columns)
        if deletes is not None:
            changed_keys_df = changed_keys_df.unionByName(deletes.select(*key_columns))
        affected_partitions = self._partitions_in(changed_keys_df) & set(
            self.partitions()
        )
        if not affected_partitions:
            self.replace(upserts)
            return
        existing_df = self.read().where(
            col(self.partition).cast("string").isin(sorted(affected_partitions))
        )
        unchanged_df = join_null_safe(
            existing_df, changed_keys_df, key_columns, "left_anti"
        )
        self.rewrite(
            unchanged_df.unionByName(upserts.select(*self.schema.names)),
            () if deletes is None else sorted(affected_partitions),
        )

    def rewrite(self, df: DataFrame, may_vanish: Sequence[str] = ()) -> None:
        """Overwrite partitions with rows derived from this table, truncating any in `may_vanish` absent from `df`.

        The rows are staged first, because a crash during the overwrite could destroy their source data.
        """
        with filesystem.own_folder(self.spark, f"{self.path}/_staged") as staging_id:
            df.select(*self.schema.names).write.parquet(self._staged_path(staging_id))
            with self.journal("rewrites").recording(staging_id):
                self.replace(self._staged(staging_id))
            self._empty_absent(may_vanish, self._staged(staging_id))

    def recover(self) -> None:
        """Replay any interrupted rewrites. Call this before deriving new rows from the table."""
        journal = self.journal("rewrites")
        for entry, staging_id in journal.interrupted().items():
            self.replace(self._staged(staging_id))
            journal.close(entry)

    def journal(self, kind: str) -> Journal:
        """Return the table's journal for the given kind of write."""
        return Journal(self.spark, f"{self.path}/_journal/{kind}")

    def _staged_path(self, staging_id: str) -> str:
        return f"{self.path}/_staged/{staging_id}/rows"

    def _staged(self, staging_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._staged_path(staging_id)
        )

    def _empty_absent(self, partitions: Collection[str], df: DataFrame) -> None:
        # An empty partitioned write leaves no data file, which is how `partitions()` detects a truncated partition.
        for value in set(partitions) - self._partitions_in(df) if partitions else ():
            empty_writer = self.spark.createDataFrame(
                [], self.schema
            ).write.partitionBy(self.partition)
            partition_path = f"{self.path}/{self.partition}={value}"
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(partition_path)

    def _partitions_in(self, df: DataFrame) -> set[str]:
        values_df = (
            df.select(self.partition)
            .distinct()
            .select(col(self.partition).cast("string"))
        )
        return {value for (value,) in values_df.collect()}
