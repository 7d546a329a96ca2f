"""Anomaly detection within each location's cumulative series. None of these operators triggers a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    posexplode_outer,
    signum,
    size,
    sort_array,
    transform,
    when,
)

from tallyframe.functions.arrays import array_diff, elements, sorted_median
from tallyframe.operators.panel import Panel, unpack


def find_decreases(totals: Panel) -> DataFrame:
    """Return a row for each cumulative total that is lower than the previous reported total.

    Adds `date`, `previous`, `cumulative`, `fall` and `recovered_on`, the first later date at or above `previous`.
    """
    reported = _drop_null_days(totals).withColumns(
        {"totals": col("series"), "series": array_diff(col("series"))}
    )
    decreases = unpack(reported, "change").where(col("change") < 0)
    index = col("index")
    previous = get("totals", index - 1)
    later_totals = F.slice("totals", index + 2, size("totals"))
    recovery_offset = array_position(
        transform(later_totals, lambda total: total >= previous), True
    ).cast("int")
    return decreases.withColumns(
        {
            "previous": previous,
            "cumulative": get("totals", index),
            "fall": -col("change"),
            "recovered_on": when(
                recovery_offset > 0, get("dates", index + recovery_offset)
            ),
        }
    )


def find_flat_runs(totals: Panel) -> DataFrame:
    """Return a row for each maximal run of consecutive day columns with the same non-null total.

    Adds `start_date`, `end_date`, `n_days`, the total as `cumulative`, and `jump_after`, the change that ended the run.
    """
    changes = array_diff(col("series"))
    starts = array_compact(
        transform(changes, lambda change, index: when(~change.eqNullSafe(0), index))
    )
    runs = (
        totals.packed()
        .withColumn("starts", starts)
        .select("*", posexplode_outer("starts").alias("run", "start"))
    )
    start = col("start")
    stop = coalesce(get("starts", col("run") + 1), size("series"))
    return runs.where(get("series", start).isNotNull()).withColumns(
        {
            "start_date": get("dates", start),
            "end_date": get("dates", stop - 1),
            "n_days": stop - start,
            "cumulative": get("series", start),
            "jump_after": get("series", stop) - get("series", start),
        }
    )


def find_spikes(
    totals: Panel, at_least: int, factor: float, baseline_days: int
) -> DataFrame:
    """Return `date` and `daily_new` for increments of `at_least` or more that exceed `factor` times their `baseline`.

    The baseline is the median increment over the preceding `baseline_days`, at least half of which must be non-null.
    """
    index = col("index")
    increment = col("daily_new")
    # Prefilter most days without sorting: at least half of the baseline days must be below the threshold.
    margins = (
        increment - factor * get("series", index - lag)
        for lag in range(1, baseline_days + 1)
    )
    sign_sum = sum(coalesce(signum(margin), lit(0.0)) for margin in margins)
    candidates = (
        totals.changes()
        .on_calendar()
        .rows("daily_new")
        .where((increment >= at_least) & (sign_sum >= 0))
    )

    sorted_window = sort_array(
        array_compact(elements(col("series"), index - baseline_days, index))
    )
    # The explode blocks predicate pushdown, which would inline the sort into the filter above and run it for every day.
    with_window = candidates.withColumn("before", explode_outer(array(sorted_window)))
    with_baseline = with_window.withColumn("baseline", sorted_median(col("before")))
    return with_baseline.where(
        (2 * size("before") >= baseline_days) & (increment > factor * col("baseline"))
    )


def fit_isotonic(totals: Panel) -> DataFrame:
    """Return each non-null total as `date` and `cumulative`, with its isotonic (non-decreasing) fit as `fitted`.

    Only series that contain a decrease are sent to Python.
    """
    non_monotonic = when(col("series") != sort_array("series"), col("series"))
    isotonic_udf = arrow_udf(_fit_isotonic_batch, "array<double>")
    daily_df = unpack(
        _drop_null_days(totals).withColumn("repaired", isotonic_udf(non_monotonic)),
        "cumulative",
    )
    return daily_df.withColumn(
        "fitted", coalesce(get("repaired", "index"), col("cumulative").cast("double"))
    )


def _fit_isotonic_batch(batch: pa.Array) -> pa.Array:
    offsets = np.cumulative_sum(
        batch.value_lengths().fill_null(0).to_numpy(),
        include_initial=True,
        dtype=np.int32,
    )
    fitted = pool_adjacent_violators(batch.flatten().to_numpy(), offsets)
    return pa.ListArray.from_arrays(offsets, fitted, mask=batch.is_null())


def pool_adjacent_violators(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the least-squares non-decreasing fit of each series in `totals`, delimited by `offsets`.

    Vectorized across series. At each step, a series merges its last two blocks if their means decrease, and otherwise
    starts a new block for its next total.
    """
    sums = np.zeros(len(totals))
    sizes = np.zeros(len(totals), int)
    start, stop = offsets[:-1], offsets[1:]
    stack_top, next_index = start - 1, start.copy()
    while True:
        multi_block = np.flatnonzero(stack_top > start)
        last = stack_top[multi_block]
        should_merge = np.zeros(len(stack_top), bool)
        should_merge[multi_block] = (
            sums[last - 1] / sizes[last - 1] > sums[last] / sizes[last]
        )
        should_push = ~should_merge & (next_index < stop)
        if not (should_merge | should_push).any():
            return np.repeat(sums / np.maximum(sizes, 1), sizes)
        merged = stack_top[should_merge]
        pushed = stack_top[should_push] + 1
        sums[merged - 1] += sums[merged]
        sizes[merged - 1] += sizes[merged]
        sizes[merged], sums[pushed], sizes[pushed] = (
            0,
            totals[next_index[should_push]],
            1,
        )
        stack_top = stack_top + should_push - should_merge
        next_index = next_index + should_push


def _drop_null_days(totals: Panel) -> DataFrame:
    """Return the packed series with null days removed."""
    cells = F.filter(
        arrays_zip("dates", "series"), lambda cell: cell["series"].isNotNull()
    )
    reported = totals.packed().withColumn("cells", cells)
    return reported.withColumns(
        {"dates": col("cells.dates"), "series": col("cells.series")}
    ).drop("cells")
