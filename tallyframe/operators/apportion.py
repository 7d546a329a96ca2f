"""Weighted allocation of integer counts using the largest remainder method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    first,
    get,
    row_number,
    signum,
    when,
    zeroifnull,
)

from tallyframe.operators.ordering import with_rows_before
from tallyframe.operators.panel import Panel
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize

# States with more counties than this are ranked across multiple tasks.
COUNTIES_PER_TASK = 100_000

_STATE_DATE_KEYS = ["state", "date"]


def share_out(
    counties: Panel, pool_name: str, counties_per_task: int = COUNTIES_PER_TASK
) -> DataFrame:
    """Allocate the daily count of each state's `pool_name` county to its other counties, in proportion to `weight`.

    Returns `state`, `county`, `date`, the original count as `reported`, and `allocated`, which for the pool is the
    negated amount distributed. Shares are rounded towards 0. Leftover units go to the largest exact remainders, with
    ties broken by ascending county name. States with no pool or no positive weight are left unchanged.
    """
    is_pool = col("county") == pool_name
    weight = col("weight")
    state_weight = col("state_weight")
    weighted = materialize(
        counties.frame.withColumn(
            "weight", when(~is_pool & (weight > 0), weight).otherwise(0)
        )
    )
    pool_series = first(when(is_pool, col("series")), ignorenulls=True).alias("pool")
    state_aggs = (
        pool_series,
        F.sum(weight).alias("state_weight"),
        count("*").alias("n_counties"),
    )
    states = materialize(weighted.groupBy("state").agg(*state_aggs))
    joined = skew_aware_join(
        weighted, states, ["state"], "n_counties", scatter_by=[col("county")]
    )

    amount = col("amount")
    pool_amount = zeroifnull(when(state_weight > 0, get("pool", col("index")))).alias(
        "amount"
    )
    columns = ["state", "county", "date", "reported"]
    daily_df = (
        Panel(joined, counties.days)
        .rows("reported")
        .select(*columns, weight, state_weight, "n_counties", pool_amount)
    )
    # Only rows eligible for an allocation are shuffled.
    is_eligible = (amount != 0) & (weight > 0)

    numerator = F.abs(amount).cast("decimal(19,0)") * weight.cast("decimal(19,0)")
    quota_cols = call_function("div", numerator, state_weight).alias("whole"), (
        numerator % state_weight
    ).alias("rest")
    quotas = daily_df.where(is_eligible).select(
        *columns, "n_counties", amount, *quota_cols
    )
    is_large_state = col("n_counties") > counties_per_task
    ranked = _rank_by_day(quotas.where(~is_large_state))
    if not states.where(is_large_state).isEmpty():
        ranked = ranked.union(_rank_by_range(quotas.where(is_large_state)))
    allocation = (col("whole") + col("gets_extra").cast("int")) * signum(amount).cast(
        "int"
    )
    ineligible = daily_df.where(~is_eligible).select(
        *columns, when(is_pool, -amount).otherwise(0)
    )
    return ranked.select(*columns, allocation.alias("allocated")).union(ineligible)


def _rank_by_day(quotas: DataFrame) -> DataFrame:
    """Rank counties by remainder per state and date, and add `gets_extra` to flag those that get a leftover unit."""
    window = Window.partitionBy(_STATE_DATE_KEYS).orderBy(desc("rest"), "county")
    base_total = F.sum("whole").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return quotas.withColumn(
        "gets_extra", row_number().over(window) <= F.abs("amount") - base_total
    )


def _rank_by_range(quotas: DataFrame) -> DataFrame:
    """Add `gets_extra` like `_rank_by_day`, without moving all of a state's counties into a single partition."""
    ranked = materialize(
        with_rows_before(
            quotas, [*map(col, _STATE_DATE_KEYS), desc("rest"), col("county")]
        )
    )
    cutoff = F.min("rows_before") + F.max(F.abs("amount")) - F.sum("whole")
    cutoffs = materialize(
        ranked.groupBy(_STATE_DATE_KEYS).agg(
            cutoff.alias("end"), count("*").alias("size")
        )
    )
    gets_extra = (col("rows_before") < col("end")).alias("gets_extra")
    return skew_aware_join(ranked, cutoffs, _STATE_DATE_KEYS, "size").select(
        *quotas.columns, gets_extra
    )
