"""How well clusters are separated: the mean silhouette of each group's points.

Dissimilarity is the squared distance. A point's mean dissimilarity to a whole cluster is its
squared distance to the cluster's mean plus the cluster's mean squared distance from there,
so no pairs of points are built. Both means come from aggregates; the spread is taken
around the mean itself, which keeps it exact for clusters far from the origin.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_small
from .kmeans import meet_centres

CHUNK_CELLS = 2_000_000  # points times clusters compared at once


def point_silhouettes(u: np.ndarray, v: np.ndarray, cluster: np.ndarray, n: np.ndarray, mean_u: np.ndarray,
                      mean_v: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Silhouette of each point, given the number of its cluster and every cluster's size, mean
    and spread. There must be two clusters or more."""
    out = np.empty(len(u))
    step = max(1, CHUNK_CELLS // len(n))
    for start in range(0, len(u), step):
        part = slice(start, start + step)
        own, rows = cluster[part], np.arange(len(cluster[part]))
        to = np.square(u[part, None] - mean_u) + np.square(v[part, None] - mean_v) + spread
        a = to[rows, own] * n[own] / np.maximum(n[own] - 1, 1)
        to[rows, own] = np.inf
        b = to.min(axis=1)
        most = np.maximum(a, b)
        out[part] = np.where((n[own] == 1) | (most == 0), 0.0, (b - a) / np.where(most == 0, 1.0, most))
    return out


def silhouettes(assigned: DataFrame, key: str) -> DataFrame:
    """``key, n_points, n_clusters, silhouette`` of points assigned to clusters.

    ``assigned`` needs ``key, cluster_id, u, v`` and is read several times. The silhouette is
    NULL for a group with one cluster.
    """
    means = assigned.groupBy(key, "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("u").alias("mean_u"), F.avg("v").alias("mean_v"))
    around = join_small(assigned.select(key, "cluster_id", "u", "v"), means, [key, "cluster_id"])
    du, dv = F.col("u") - F.col("mean_u"), F.col("v") - F.col("mean_v")
    clusters = around.groupBy(key, "cluster_id", "n", "mean_u", "mean_v").agg(
        F.avg(du * du + dv * dv).alias("spread"))
    schema = f"{key} {assigned.schema[key].dataType.simpleString()}, n_points long, n_clusters long, total double"

    def judge(points: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("cluster_id")
        total = None
        if own.num_rows > 1 and points.num_rows:
            place = np.searchsorted(own["cluster_id"].to_numpy(), points["cluster_id"].to_numpy())
            total = point_silhouettes(points["u"].to_numpy(), points["v"].to_numpy(), place, *(
                own[c].to_numpy() for c in ("n", "mean_u", "mean_v", "spread"))).sum()
        row = [points[key].slice(0, 1), pa.array([points.num_rows]), pa.array([own.num_rows]),
               pa.array([total], pa.float64())]
        return pa.table([c.slice(0, min(points.num_rows, 1)) for c in row],
                        names=[key, "n_points", "n_clusters", "total"])

    parts = meet_centres(assigned.select(key, "cluster_id", "u", "v"), clusters, key, judge, schema)
    whole = parts.groupBy(key, "n_clusters").agg(F.sum("n_points").alias("n_points"), F.sum("total").alias("total"))
    return whole.select(key, "n_points", "n_clusters", (F.col("total") / F.col("n_points")).alias("silhouette"))
