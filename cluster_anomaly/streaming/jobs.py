"""Streaming jobs over ``point_lines``.

All of them run the line stream of :mod:`.lines` with a trigger that
processes every available row and stops, checkpointing progress under a
stable folder per job and input, so a later call resumes where the last one
stopped. Per-file results (bounds, scores, detector runs) are refreshed for
the files a batch touched and written per batch; the result of a job is the
newest refresh of every file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import detector
from ..operators.scaling import scaled
from ..plans import models as model_jobs
from ..session import join_small, read_table, write_text_by_folder
from ..sources import models as M
from .lines import LineStreamTable, read_or_empty, run_line_stream, stream_root

# Rows loaded more than this long after their measurement are late.
ON_TIME = "INTERVAL 2 HOURS"


def _touched(batch: DataFrame) -> DataFrame:
    return batch.select("file_id").distinct()


def _newest_per_file(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Rows of each file's newest refresh, with columns ``schema``.

    Beside the rows lie the files of every refresh, also those left without rows.
    """
    files = read_or_empty(spark, os.path.join(root, f"{name}_files"), "file_id bigint, batch_id int")
    newest = files.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    rows = read_or_empty(spark, os.path.join(root, name), f"{schema}, batch_id int")
    return rows.join(newest, ["file_id", "batch_id"])


def _write_refresh(df: DataFrame, files: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, name, f"batch_id={batch_id}"))
    files.write.mode("overwrite").parquet(
        os.path.join(root, f"{name}_files", f"batch_id={batch_id}"))


# --------------------------------------------------------------- clean points

def stream_upsert_clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a clean-points table current from the line stream.

    New points are added, corrected lines replaced and lines whose newest
    version has no point removed (and appended to the quarantine table).
    """
    table = run_line_stream(spark, data_dir, stream_root(spark, "stream_upsert_clean_points",
                                                         data_dir))
    return table.points().select("file_id", "line_no", "x", "y", "updated_at")


# --------------------------------------------------------------- file bounds

BOUNDS_SCHEMA = ("file_id bigint, n_points bigint, x_lo double, x_hi double, y_lo double, "
                 "y_hi double, last_loaded_at timestamp_ntz, k int")


def _file_bounds(current: DataFrame) -> DataFrame:
    ok = F.col("reason") == T.REASON_OK
    return current.groupBy("file_id").agg(
        F.count_if(ok).alias("n_points"),
        F.min(F.when(ok, F.col("x"))).alias("x_lo"),
        F.max(F.when(ok, F.col("x"))).alias("x_hi"),
        F.min(F.when(ok, F.col("y"))).alias("y_lo"),
        F.max(F.when(ok, F.col("y"))).alias("y_hi"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).withColumn("k", T.k_rule("n_points"))


def stream_file_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: current point count, axis bounds, count-rule k and the
    latest load, refreshed for every file a batch touches."""
    root = stream_root(spark, "stream_file_bounds", data_dir)

    def refresh(table: LineStreamTable, batch: DataFrame, batch_id: int) -> None:
        touched = _touched(batch)
        _write_refresh(_file_bounds(table.current(touched)), touched, root, "bounds", batch_id)

    run_line_stream(spark, data_dir, root, on_batch=refresh)
    bounds = _newest_per_file(spark, root, "bounds", BOUNDS_SCHEMA)
    return bounds.where(F.col("n_points") > 0).select(
        "file_id", "n_points", "x_lo", "x_hi", "y_lo", "y_hi", "k", "last_loaded_at")


# ------------------------------------------------------------------- scoring

def _latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_models(read_table(spark, data_dir, "models"))


SCORE_SCHEMA = ("file_id bigint, line_no bigint, model_id bigint, x double, y double, cluster_id int, "
                "sq_dist double, dist_ratio double, is_small_cluster boolean, is_distant boolean, "
                "is_outlier boolean")
SCORE_COLUMNS = ["file_id", "line_no", "model_id", "x", "y", "cluster_id", "sq_dist",
                 "dist_ratio", "is_small_cluster", "is_distant", "is_outlier"]


def stream_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current point of every file with a model, scored against the
    file's latest model; each batch rescores the files it touched whole, so
    earlier points' flags follow changes in their cluster's size or mean.

    Files that no batch touched are rescored when a newer model has been saved.
    Batch ``b`` writes refresh ``2 b``. A refresh for newer models takes the odd
    number after the last batch and holds every file whose model has changed since
    its last batch, so repeating it replaces it.
    """
    root = stream_root(spark, "stream_score_lines", data_dir)
    latest = _latest_models(spark, data_dir)
    centres = read_table(spark, data_dir, "model_centres")

    current_model = latest.select("file_id", "model_id")

    def rescore(table: LineStreamTable, files: DataFrame, number: int) -> None:
        scored = model_jobs.score_with_models(table.points(files), latest, centres, model_jobs.POINT_COLUMNS)
        _write_refresh(scored.select(*SCORE_COLUMNS), files.join(current_model, "file_id", "left"),
                       root, "scores", number)

    table = run_line_stream(spark, data_dir, root, on_batch=lambda table, batch, batch_id: rescore(
        table, _touched(batch), 2 * batch_id))
    by_batch = read_or_empty(spark, os.path.join(root, "scores_files"),
                             "file_id bigint, model_id bigint, batch_id int").where("batch_id % 2 = 0")
    used = by_batch.groupBy("file_id").agg(
        F.max_by("model_id", "batch_id").alias("used"))
    stale = used.join(current_model, "file_id").where(~F.col("used").eqNullSafe(F.col("model_id")))
    last = by_batch.agg(F.max("batch_id")).first()[0]
    if last is not None and not stale.isEmpty():
        rescore(table, stale.select("file_id"), last + 1)
    return _newest_per_file(spark, root, "scores", SCORE_SCHEMA).select(*SCORE_COLUMNS)


# ---------------------------------------------------------------- window drift

def _on_time(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("observed_at").isNotNull()
                            & (F.col("loaded_at") <= F.col("observed_at") + F.expr(ON_TIME)))


def window_drift(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Per file and hour of measurement: points, and those outside the
    latest model's scaling bounds."""
    bounds = latest.select("file_id", "x_lo", "x_hi", "y_lo", "y_hi")
    joined = join_small(points, bounds, "file_id")
    u = scaled(F.col("x"), F.col("x_lo"), F.col("x_hi"))
    v = scaled(F.col("y"), F.col("y_lo"), F.col("y_hi"))
    outside = (u < 0) | (u > 1) | (v < 0) | (v > 1)
    return joined.groupBy("file_id", F.date_trunc("hour", "observed_at").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("n_points"), F.count_if(outside).alias("n_outside"))


def stream_window_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and hour: on-time streamed points and those outside the bounds
    of the file's latest model; rows loaded over two hours late are ignored."""
    root = stream_root(spark, "stream_window_drift", data_dir)
    table = run_line_stream(spark, data_dir, root, deliveries=_on_time)
    current = table.current()
    points = current.where(F.col("reason") == T.REASON_OK).select(
        "file_id", "line_no", "observed_at", "x", "y")
    out = window_drift(points, _latest_models(spark, data_dir))
    return out.select("file_id", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                      "n_points", "n_outside")


# ------------------------------------------------------ detector on completion

def stream_detect_completed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole detector on every file whose current lines reach its
    declared count, whenever a batch touches it, and write both lists.

    Returns the newest run of every completed file: points, centres and how
    many points each check flagged; the lists lie under the job's folder.
    """
    root = stream_root(spark, "stream_detect_completed_files", data_dir)
    declared = read_table(spark, data_dir, "point_files").where(
        F.col("declared_lines").isNotNull()).select("file_id", "declared_lines")

    def refresh(table: LineStreamTable, batch: DataFrame, batch_id: int) -> None:
        touched = _touched(batch)
        current = table.current(touched)
        counts = current.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
        complete = counts.join(declared, "file_id").where(
            F.col("n_lines") >= F.col("declared_lines")).select("file_id").persist()
        if complete.count() == 0:
            return
        points = table.points(complete)
        detection = detector.detect(points, "file_id")
        scored = detection.scored
        write_text_by_folder(detector.outlier_lists(scored, "file_id"), ["file_id", "check_name"],
                             os.path.join(root, "lists", f"batch_id={batch_id}"))
        summary = scored.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_points"),
            F.count_if("is_small_cluster").alias("n_small"),
            F.count_if("is_distant").alias("n_distant"),
            F.count_if("is_outlier").alias("n_outliers"),
        ).join(detection.centres.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_centres")),
               "file_id")
        _write_refresh(summary, complete, root, "runs", batch_id)
        detection.unpersist()
        complete.unpersist()

    run_line_stream(spark, data_dir, root, on_batch=refresh)
    runs = _newest_per_file(spark, root, "runs", "file_id bigint, n_points bigint, n_small bigint, "
                            "n_distant bigint, n_outliers bigint, n_centres bigint")
    return runs.select("file_id", "batch_id", "n_points", "n_centres", "n_small", "n_distant",
                       "n_outliers")

