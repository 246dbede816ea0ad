"""Saved k-means models: their centres, their files' points in model units.

A saved model carries the scaling bounds it was fitted with and its
thresholds; its centres are in scaled units. Scoring a model means scaling
its file's current clean points by the model's bounds and assigning each
point to the nearest centre. A file can have several models, so every row
here is keyed by ``model_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import kmeans
from ..operators.scaling import scaled
from ..session import join_small

MODEL_PARAMS = ["model_id", "file_id", "fitted_at", "k", "x_lo", "x_hi", "y_lo", "y_hi",
                "gap_ratio", "distance_ratio"]


def centres(model_centres: DataFrame) -> DataFrame:
    """One row per model centre; repeated copies of a row are removed."""
    return model_centres.select("model_id", "cluster_id", "cx", "cy").dropDuplicates(
        ["model_id", "cluster_id"])


def latest_models(models: DataFrame) -> DataFrame:
    """Each file's latest model (greatest ``fitted_at``, then ``model_id``)
    with the file's model count."""
    order = F.struct("fitted_at", "model_id")
    latest = models.groupBy("file_id").agg(
        F.max_by(F.struct(*[c for c in MODEL_PARAMS if c != "file_id"]), order).alias("_m"),
        F.count(F.lit(1)).alias("n_models"),
    )
    return latest.select("file_id", "_m.*", "n_models")


LATEST_SCHEMA = ("file_id bigint, model_id bigint, fitted_at timestamp_ntz, k int, gap_ratio double, "
                 "distance_ratio double, model_ids array<bigint>")


def merge_models(latest: DataFrame, models: DataFrame) -> DataFrame:
    """Each file's latest model (``LATEST_SCHEMA``) after more models were saved.

    A row is replaced only by a later model. Models may come in any order, and again.
    """
    values = ["model_id", "fitted_at", "k", "gap_ratio", "distance_ratio"]
    saved = models.select("file_id", *values, F.array("model_id").alias("model_ids"))
    return latest.unionByName(saved).groupBy("file_id").agg(
        F.max_by(F.struct(*values), F.struct("fitted_at", "model_id")).alias("_m"),
        F.array_distinct(F.flatten(F.collect_list("model_ids"))).alias("model_ids"),
    ).select("file_id", "_m.*", "model_ids")


def points_under_models(points: DataFrame, models: DataFrame) -> DataFrame:
    """Each clean point once per model of its file, scaled by that model.

    ``points`` holds ``file_id, line_no, x, y`` (and any extra columns);
    ``models`` the model rows. Adds ``model_id``, ``u``, ``v`` and the
    model's thresholds. The model table is broadcast after a size check, so
    the largest file's points are never shuffled for this join.
    """
    params = models.select("model_id", "file_id", "x_lo", "x_hi", "y_lo", "y_hi",
                           "gap_ratio", "distance_ratio")
    joined = join_small(points, params, "file_id")
    return joined.withColumns({
        "u": scaled(F.col("x"), F.col("x_lo"), F.col("x_hi")),
        "v": scaled(F.col("y"), F.col("y_lo"), F.col("y_hi")),
    }).drop("x_lo", "x_hi", "y_lo", "y_hi")


def assign_to_models(points: DataFrame, models: DataFrame, model_centres: DataFrame) -> DataFrame:
    """Scale and assign every point under every model of its file.

    Adds ``model_id, u, v, gap_ratio, distance_ratio, cluster_id, sq_dist``.
    """
    under = points_under_models(points, models)
    return kmeans.assign(under, centres(model_centres), "model_id")
