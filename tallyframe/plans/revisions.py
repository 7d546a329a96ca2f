"""Jobs that apply the publisher's revised daily reports to the stored history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    struct,
    when,
    zeroifnull,
)

from tallyframe.operators.feeds import (
    CURRENT_ROW_ORDER,
    STATE_FEED,
    WORLD_FEED,
    country_totals,
    filter_by_days,
    list_report_dates,
    state_snapshots,
)
from tallyframe.operators.relational import stack
from tallyframe.plans.loads import get_or_copy_history
from tallyframe.schemas import STATE_HISTORY
from tallyframe.sources.tables import read_table
from tallyframe.workspace import materialize

_STATE_DAY_KEYS = ("province_state", "add_date")


def upsert_state_revisions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the full state feed into the history table, keeping one row per non-null state and date.

    Feed rows take precedence over stored rows, and only changed dates are rewritten. Returns each key's values and
    its `action`: `inserted`, `updated`, `unchanged`, or `kept` if the key is missing from the feed.
    """
    history = get_or_copy_history(spark, tables, output, STATE_FEED)
    merged_df = materialize(
        _resolve_upsert_rows(
            history.read(), state_snapshots(read_table(spark, tables, "state_reports"))
        )
    )
    changed_days = [
        row.add_date
        for row in merged_df.where(~col("is_settled"))
        .select("add_date")
        .distinct()
        .collect()
    ]
    valid_df = merged_df.where(col("province_state").isNotNull())
    history.rewrite(
        valid_df.where(col("add_date").isin(changed_days)),
        may_vanish=[str(day) for day in changed_days],
    )
    return valid_df.select(*_STATE_DAY_KEYS, *CURRENT_ROW_ORDER, "action")


def _resolve_upsert_rows(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Resolve the row to keep and its `action` per state and date. `is_settled` marks keys that need no rewrite."""
    detail_cols = [
        name
        for name in STATE_HISTORY.names
        if name not in _STATE_DAY_KEYS + CURRENT_ROW_ORDER
    ]
    sort_key = struct(
        "last_update",
        *(zeroifnull(name).alias(name) for name in ("confirmed", "deaths")),
    )
    version = struct(sort_key.alias("figures"), struct(*detail_cols).alias("details"))
    is_stored = col("side") == "stored"
    has_state = col("province_state").isNotNull()
    is_complete = has_state & col("confirmed").isNotNull() & col("deaths").isNotNull()
    versions_df = (
        stack("side", {"stored": stored_df, "fed": feed_df.where(has_state)})
        .groupBy(*_STATE_DAY_KEYS)
        .agg(
            F.max(when(is_stored, version)).alias("stored"),
            F.max(when(~is_stored, version)).alias("fed"),
            ((count_if(is_stored) == 1) & bool_and(is_complete)).alias("is_tidy"),
        )
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("fed").isNull(), "kept")
        .when(col("stored.figures") == col("fed.figures"), "unchanged")
        .otherwise("updated")
    )
    resolved_version = coalesce("fed", "stored")
    is_up_to_date = col("is_tidy") & resolved_version.eqNullSafe(col("stored"))
    resolved_df = versions_df.withColumns(
        {"winner": resolved_version, "action": action, "is_settled": is_up_to_date}
    )
    return resolved_df.select(
        *_STATE_DAY_KEYS, "winner.figures.*", "winner.details.*", "action", "is_settled"
    )


def restate_country_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recompute the stored country totals for every date still in the feed and return the change log.

    Each row's `action` is `insert`, `update` or `delete`. Unchanged totals are omitted.
    """
    history = get_or_copy_history(spark, tables, output, WORLD_FEED)
    reports_df = read_table(spark, tables, "world_reports")
    common_days = sorted(set(list_report_dates(reports_df)) & set(history.days()))
    merge_keys = ["country", "add_date"]
    stored_df = (
        history.read()
        .where(col("add_date").isin(common_days) & col("country").isNotNull())
        .groupBy(*merge_keys)
        .agg(
            struct(
                F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths")
            ).alias("old")
        )
    )
    restated_df = country_totals(filter_by_days(reports_df, common_days)).withColumn(
        "new", struct("confirmed", "deaths")
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") != col("new"), "update")
    )
    changes_df = materialize(
        stored_df.join(restated_df, merge_keys, "full")
        .withColumn("action", action)
        .dropna(subset="action")
    )
    is_delete = col("action") == "delete"
    history.merge(
        changes_df.where(~is_delete), merge_keys, deletes=changes_df.where(is_delete)
    )
    total_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("confirmed", "deaths")
        for side in ("old", "new")
    ]
    return changes_df.select(*merge_keys, "action", *total_cols)
