"""Region adjacency. Two regions are adjacent if their boundaries share at least two distinct points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize

_POINT_COLUMNS = ["lon", "lat"]

# A point shared by more regions than this is a hot point (`is_busy`). Its regions are never enumerated pairwise.
HOT_POINT_REGIONS = 32
# Cliques are built from subsets of at most this many of a group's hottest points. Its other points use explicit pairs.
CLIQUE_POINTS = 6


@dataclass(frozen=True)
class Borders:
    """A compact adjacency graph that avoids enumerating pairs when many regions share the same points.

    Regions with an identical set of two or more hot points form a group: through those points they are adjacent to
    each other and to the same other groups. `members` maps each such `region` to its `group`, identified by its minimum
    region. `cliques` holds the groups that share two or more of their hottest `points`, and `links` pairs each `group`
    with its remaining `neighbour` groups. `pairs` lists all remaining (`region`, `neighbour`) pairs in both directions.
    """

    members: DataFrame
    cliques: DataFrame
    links: DataFrame
    pairs: DataFrame

    @classmethod
    def of(
        cls,
        vertices: DataFrame,
        hot_threshold: int = HOT_POINT_REGIONS,
        max_clique_points: int = CLIQUE_POINTS,
    ) -> Borders:
        """Build the adjacency graph from `vertices`. Neither limit affects which regions are adjacent."""
        points = vertices.select("region", *_POINT_COLUMNS).distinct()
        region_counts = (
            points.groupBy(*_POINT_COLUMNS)
            .agg(count("*").alias("n_regions"))
            .where(col("n_regions") > 1)
        )
        with_counts = skew_aware_join(
            points, materialize(region_counts), _POINT_COLUMNS, "n_regions"
        ).dropna(subset="n_regions")
        shared_points = materialize(
            with_counts.withColumn("is_busy", col("n_regions") > hot_threshold)
        )
        hot_points = shared_points.where("is_busy")
        region_digests = hot_points.groupBy("region").agg(
            count("*").alias("n_points"), _set_digest(*_POINT_COLUMNS)
        )
        groups = (
            region_digests.where(col("n_points") > 1)
            .groupBy("digest")
            .agg(F.min("region").alias("group"))
        )
        members = materialize(
            region_digests.join(groups, "digest").select("region", "group")
        )
        group_points = hot_points.join(
            members.where(col("region") == col("group")), "region", "left_semi"
        )
        flagged = materialize(
            _mark_hot_points(
                group_points.select("region", *_POINT_COLUMNS),
                hot_threshold,
                max_clique_points,
            )
        )
        return cls(
            members,
            _build_cliques(flagged),
            _find_border_pairs(flagged).withColumnRenamed("region", "group"),
            _find_border_pairs(shared_points),
        )

    def spanning_edges(self) -> DataFrame:
        """Return a reduced edge list with the same connected components as the full adjacency graph."""
        star_edges = _add_clique_aggregates(
            self.cliques.where(size("points") == 2), F.min("group").alias("least")
        )
        return (
            self.members.union(star_edges.select("group", "least"))
            .union(self.links)
            .union(self.pairs)
        )

    def with_neighbour_mean(self, regions: DataFrame, value_col: str) -> DataFrame:
        """Add `n_neighbours`, `n_rated` (neighbours with a non-null `value_col`) and `neighbour_mean` per region."""
        metrics = {
            "n": lit(1),
            "n_rated": col(value_col).isNotNull().cast("int"),
            "total": zeroifnull(value_col),
        }

        def sum_over_neighbours(
            edges: DataFrame, metrics_df: DataFrame, key: str, output_col: str
        ) -> DataFrame:
            sums = struct(*(F.sum(metric).alias(metric) for metric in metrics)).alias(
                output_col
            )
            return (
                edges.join(metrics_df.withColumnRenamed(key, "neighbour"), "neighbour")
                .groupBy(key)
                .agg(sums)
            )

        with_group = regions.join(self.members, "region", "left").withColumn(
            "group", coalesce("group", "region")
        )
        group_totals = materialize(
            with_group.groupBy("group").agg(
                *(F.sum(expr).alias(name) for name, expr in metrics.items())
            )
        )
        clique_sums = struct(*(F.sum(name).alias(name) for name in metrics)).alias(
            "clique"
        )
        # Inclusion-exclusion: these coefficients sum to 1 over all subsets of two or more shared points.
        coefficient = (size("points") - 1) * (1 - size("points") % 2 * 2)
        union_sums = struct(
            *(F.sum(coefficient * col("clique")[name]).alias(name) for name in metrics)
        ).alias("united")
        clique_totals = (
            _add_clique_aggregates(
                self.cliques.join(group_totals, "group"), clique_sums
            )
            .groupBy("group")
            .agg(union_sums)
        )
        link_totals = sum_over_neighbours(self.links, group_totals, "group", "linked")
        group_stats = group_totals.join(clique_totals, "group", "left").join(
            link_totals, "group", "left"
        )
        pair_totals = sum_over_neighbours(
            self.pairs, regions.withColumns(metrics), "region", "paired"
        )
        n_neighbours, n_rated, total = (
            coalesce(f"united.{name}", name)
            - expr
            + zeroifnull(f"linked.{name}")
            + zeroifnull(f"paired.{name}")
            for name, expr in metrics.items()
        )
        mean = try_divide(total, n_rated)
        output_cols = (
            n_neighbours.alias("n_neighbours"),
            n_rated.alias("n_rated"),
            mean.alias("neighbour_mean"),
        )
        return (
            with_group.join(pair_totals, "region", "left")
            .join(group_stats, "group")
            .select(*regions.columns, *output_cols)
        )


def _set_digest(*columns: str) -> Column:
    """Fingerprint a set with two sums of independent 64-bit hashes, which avoids sorting or collecting it."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)
    )
    return array(*hash_sums).alias("digest")


def _mark_hot_points(
    points: DataFrame, hot_threshold: int, max_clique_points: int
) -> DataFrame:
    """Return the shared points, flagging each region's hottest ones as `is_busy`.

    Among points shared by the same set of regions, only two are kept, as two are enough to establish adjacency.
    """
    point_stats = points.groupBy(*_POINT_COLUMNS).agg(
        count("*").alias("n_regions"), _set_digest("region")
    )
    min_max_points = array_distinct(
        array(F.min(struct(*_POINT_COLUMNS)), F.max(struct(*_POINT_COLUMNS)))
    ).alias("two")
    region_sets = (
        point_stats.where(col("n_regions") > 1)
        .groupBy("digest", "n_regions")
        .agg(min_max_points)
    )
    representatives = skew_aware_join(
        points,
        materialize(region_sets.select("n_regions", inline("two"))),
        _POINT_COLUMNS,
        "n_regions",
    ).dropna()
    rank = row_number().over(
        Window.partitionBy("region").orderBy(desc("n_regions"), *_POINT_COLUMNS)
    )
    return representatives.withColumn(
        "is_busy", (rank <= max_clique_points) & (col("n_regions") > hot_threshold)
    )


def _build_cliques(points: DataFrame) -> DataFrame:
    """Return one row per region (as `group`) and subset of two or more of its hot `points`."""
    hot_points = (
        points.where("is_busy")
        .groupBy("region")
        .agg(sort_array(collect_list(struct(*_POINT_COLUMNS))).alias("busy"))
    )
    bitmasks = hot_points.withColumn(
        "choice", explode(sequence(lit(1), F.pow(2, size("busy")).cast("int") - 1))
    )
    subset = F.filter("busy", lambda _, index: getbit("choice", index) == 1)
    return bitmasks.where(bit_count("choice") > 1).select(
        col("region").alias("group"), subset.alias("points")
    )


def _add_clique_aggregates(cliques: DataFrame, agg_expr: Column) -> DataFrame:
    """Compute `agg_expr` per clique and join the result back to each member."""
    aggregates = materialize(
        cliques.groupBy("points").agg(count("*").alias("n_groups"), agg_expr)
    )
    return skew_aware_join(cliques, aggregates, ["points"], "n_groups")


def _find_border_pairs(points: DataFrame) -> DataFrame:
    """Return region pairs that share at least two points, of which fewer than two are hot for both regions."""
    neighbour_points = points.select(
        col("region").alias("neighbour"),
        *_POINT_COLUMNS,
        col("is_busy").alias("is_busy_there"),
    )
    matches = (
        points.where(~col("is_busy"))
        .join(neighbour_points, _POINT_COLUMNS)
        .where(col("region") != col("neighbour"))
    )
    # The left side of the join excludes hot points, so add the reverse pair when the point is hot for the neighbour.
    reverse_pair = when(
        col("is_busy_there"), F.expr("struct(neighbour AS region, region AS neighbour)")
    )
    symmetric_pairs = matches.select(
        inline(array_compact(array(struct("region", "neighbour"), reverse_pair)))
    )
    candidates = symmetric_pairs.groupBy("region", "neighbour").agg(
        count("*").alias("n_quiet")
    )
    region_hot_points = candidates.join(points.where("is_busy"), "region")
    shared_hot_points = region_hot_points.join(
        neighbour_points.where("is_busy_there"), ["neighbour", *_POINT_COLUMNS]
    )
    hot_counts = shared_hot_points.groupBy("region", "neighbour").agg(
        count("*").alias("n_busy")
    )
    with_counts = candidates.join(hot_counts, ["region", "neighbour"], "left").fillna(
        {"n_busy": 0}
    )
    return with_counts.where("n_busy < 2 AND n_quiet + n_busy >= 2").select(
        "region", "neighbour"
    )
