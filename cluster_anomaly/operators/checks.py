"""The two outlier checks applied to points already assigned to clusters.

* **Small clusters.** A group's clusters are ordered by size, largest first
  (ties by ``cluster_id``). The first cluster at least ``gap_ratio`` times
  the size of the next one is the cut; every point of every later cluster
  is an outlier. No cut means no outliers.
* **Distant points.** A point is an outlier when its squared distance to its
  centre is at least ``distance_ratio`` times the mean squared distance of
  its cluster (the point itself included). A zero mean gives no ratio and no
  flag.

Statistics are computed per ``(group, cluster)`` with hash aggregates, so the
only rows that ever share a window are one group's clusters (at most ``k``).
The statistics are then joined back to the points, broadcast when their row
count is within the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import join_small, written

SMALL_CLUSTER = "small_cluster"
DISTANT = "distant"


def cluster_stats(assigned: DataFrame, key: str) -> DataFrame:
    """``key, cluster_id, n_points, mean_sq_dist`` for every cluster with points."""
    return assigned.groupBy(key, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("sq_dist").alias("mean_sq_dist"),
    )


def size_profile(stats: DataFrame, key: str, gap_ratio: Column) -> DataFrame:
    """Rank clusters by size and mark those after the first size gap.

    Adds ``size_rank`` (from 0), ``next_size``, ``size_ratio``, ``cut_rank``
    and ``is_small_cluster`` to a per-cluster table. ``gap_ratio`` may be a
    literal or a column of the table (a per-group threshold).
    """
    order = Window.partitionBy(key).orderBy(F.desc("n_points"), F.asc("cluster_id"))
    whole = Window.partitionBy(key)
    ranked = stats.withColumns({
        "size_rank": (F.row_number().over(order) - 1).cast("long"),
        "next_size": F.lead("n_points").over(order),
    }).withColumn("size_ratio", F.col("n_points").cast("double") / F.col("next_size"))
    gap = F.when(F.col("size_ratio") >= gap_ratio, F.col("size_rank"))
    ranked = ranked.withColumn("cut_rank", F.min(gap).over(whole))
    return ranked.withColumn(
        "is_small_cluster", F.coalesce(F.col("size_rank") > F.col("cut_rank"), F.lit(False))
    )


def small_flag_at(gap_ratio: float, key: str = "model_id") -> Column:
    """Small-cluster flag of a ranked profile row for another gap ratio."""
    gap = F.when(F.col("size_ratio") >= F.lit(float(gap_ratio)), F.col("size_rank"))
    cut = F.min(gap).over(Window.partitionBy(key))
    return F.coalesce(F.col("size_rank") > cut, F.lit(False))


def distance_ratio_expr() -> Column:
    """``sq_dist / mean_sq_dist``; NULL when the mean is 0."""
    return F.col("sq_dist") / F.when(F.col("mean_sq_dist") != 0, F.col("mean_sq_dist"))


def profile_clusters(
    assigned: DataFrame, key: str, gap_ratio: Column | float = 5.0,
    params: DataFrame | None = None,
) -> DataFrame:
    """Per-cluster statistics with the small-cluster verdict.

    ``params`` optionally carries per-group thresholds (``key, gap_ratio``);
    it is joined onto the per-cluster table, which is tiny next to the points.
    """
    stats = cluster_stats(assigned, key)
    if params is not None:
        stats = join_small(stats, params.select(key, "gap_ratio"), key)
        gap = F.col("gap_ratio")
    else:
        gap = F.lit(float(gap_ratio)) if not isinstance(gap_ratio, Column) else gap_ratio
    return size_profile(stats, key, gap)


def score(
    assigned: DataFrame,
    key: str,
    gap_ratio: float = 5.0,
    distance_ratio: float = 8.0,
    params: DataFrame | None = None,
) -> DataFrame:
    """Apply both checks to assigned points.

    ``assigned`` needs ``key, cluster_id, sq_dist``. Thresholds are
    literals, or per group from ``params`` (``key, gap_ratio,
    distance_ratio``). Adds ``n_points, mean_sq_dist, dist_ratio,
    is_small_cluster, is_distant, is_outlier``. The assigned points are written once, as
    both the statistics and the flags need them; leave out columns that nobody reads.
    """
    assigned = written(assigned, "assigned")
    return flag_points(assigned, profile_clusters(assigned, key, gap_ratio, params), key, distance_ratio, params)


def flag_points(assigned: DataFrame, profile: DataFrame, key: str, distance_ratio: float = 8.0,
                params: DataFrame | None = None) -> DataFrame:
    """The flags of :func:`score` for any assigned points, given the profile of all clusters."""
    keep = [key, "cluster_id", "n_points", "mean_sq_dist", "is_small_cluster"]
    if params is not None:
        profile = join_small(profile, params.select(key, "distance_ratio"), key)
        keep.append("distance_ratio")
        limit = F.col("distance_ratio")
    else:
        limit = F.lit(float(distance_ratio))
    joined = join_small(assigned, profile.select(*keep), [key, "cluster_id"])
    ratio = distance_ratio_expr()
    scored = joined.withColumn("dist_ratio", ratio).withColumn(
        "is_distant", F.coalesce(F.col("dist_ratio") >= limit, F.lit(False))
    ).withColumn("is_outlier", F.col("is_small_cluster") | F.col("is_distant"))
    if params is not None:
        scored = scored.drop("distance_ratio")
    return scored


def check_summary(scored: DataFrame, key: str) -> DataFrame:
    """Two rows per group: how many points each check flagged and whether any."""
    per_group = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("is_small_cluster").alias("_small"),
        F.count_if("is_distant").alias("_distant"),
    )
    long = per_group.select(
        key, "n_points",
        F.explode(F.array(
            F.struct(F.lit(SMALL_CLUSTER).alias("check_name"), F.col("_small").alias("n_outliers")),
            F.struct(F.lit(DISTANT).alias("check_name"), F.col("_distant").alias("n_outliers")),
        )).alias("_c"),
    )
    return long.select(
        key, "_c.check_name", "n_points", "_c.n_outliers",
        (F.col("_c.n_outliers") > 0).alias("found"),
    )
