"""A daily time series table whose derived columns are recomputed as new, late and corrected counts arrive."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, zeroifnull

from tallyframe.operators.relational import join_null_safe
from tallyframe.operators.series import series_window
from tallyframe.sources.partitioned_table import PartitionedTable
from tallyframe.workspace import temporary_copy

# Extra lookback days, so that a few gaps in a series do not force a read of its full history.
_SPARE_DAYS = 7


@dataclass(frozen=True)
class SeriesTable:
    """Time series partitioned by `date`, with a `confirmed` count and the columns that `derive` computes from it.

    A derived value may depend on the counts of `reach` preceding rows and `reach - 1` following rows, or on a window
    of the same total size at either end of a series.
    """

    table: PartitionedTable
    keys: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    reach: int

    def take_in(self, counts_df: DataFrame) -> None:
        """Ingest counts, which must be unique by key and date, and upsert the rows that change as a result.

        The maximum count per key and date is kept, so this operation is idempotent.
        """
        self.table.recover()
        with (
            temporary_copy(self.table.spark, counts_df) as incoming_df,
            self._surroundings(incoming_df) as existing_df,
            temporary_copy(
                self.table.spark, self._recomputed(existing_df, incoming_df)
            ) as recomputed_df,
        ):
            self.table.merge(recomputed_df.where("is_changed"), [*self.keys, "date"])

    @contextmanager
    def _surroundings(self, incoming_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the existing rows needed to recompute the incoming series. `is_cut` flags a truncated history.

        If a series has enough rows in the lookback window before the batch, its older rows are omitted.
        """
        batch_start_date = str(incoming_df.agg(F.min("date")).first()[0] or "")
        lookback_rows = 2 * self.reach - 1
        older_partitions = [
            day for day in self.table.partitions() if day < batch_start_date
        ][: -lookback_rows - _SPARE_DAYS]
        existing_df = self.table.read()
        affected_keys_df = incoming_df.select(*self.keys).distinct()
        if not older_partitions:
            yield join_null_safe(
                existing_df, affected_keys_df, self.keys, "left_semi"
            ).withColumn("is_cut", lit(False))
            return
        is_before_lookback = col("date") <= older_partitions[-1]
        lookback_counts_df = (
            existing_df.where(~is_before_lookback & (col("date") < batch_start_date))
            .groupBy(*self.keys)
            .count()
        )
        is_truncated = (zeroifnull("count") >= lookback_rows).alias("is_cut")
        flagged_keys_df = join_null_safe(
            affected_keys_df, lookback_counts_df, self.keys, "left"
        ).select(*self.keys, is_truncated)
        with temporary_copy(
            self.table.spark, flagged_keys_df.where("NOT is_cut")
        ) as full_history_keys_df:
            recent_df = join_null_safe(
                existing_df.where(~is_before_lookback),
                flagged_keys_df,
                self.keys,
                "inner",
            )
            yield recent_df.unionByName(
                join_null_safe(
                    existing_df.where(is_before_lookback),
                    full_history_keys_df,
                    self.keys,
                    "inner",
                )
            )

    def _recomputed(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Recompute rows from the existing and incoming counts, flagging new or modified rows with `is_changed`."""
        row_key = [*self.keys, "date"]
        stored_aliases = {
            name: f"stored_{name}"
            for name in self.table.schema.names
            if name not in row_key
        }
        baseline_df = existing_df.withColumns(
            {alias: col(name) for name, alias in stored_aliases.items()}
        )
        # Each side has at most one row per key and date, so all later steps can reuse one shuffle on the series keys.
        series_df = (
            baseline_df.unionByName(incoming_df, allowMissingColumns=True)
            .repartition(*self.keys)
            .groupBy(*row_key)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ["confirmed", "is_cut", *stored_aliases.values()]
                )
            )
        )
        # The first rows of a truncated series lack the history to recompute correctly, but the batch can't affect them.
        is_warmup_row = col("is_cut").eqNullSafe(True) & (
            row_number().over(series_window(self.keys)) <= self.reach
        )
        has_changed = reduce(
            or_,
            (
                ~col(name).eqNullSafe(col(alias))
                for name, alias in stored_aliases.items()
            ),
        )
        derived_df = self.derive(series_df.withColumn("is_lead_in", is_warmup_row))
        return derived_df.select(
            *self.table.schema.names,
            (has_changed & ~col("is_lead_in")).alias("is_changed"),
        )
