"""Jobs that keep models and outliers current: refresh, explain, compare, promote.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Models that a job
saves lie beside each other as ``models.parquet`` and ``model_centres.parquet``, the form in
which every job that scores with saved models reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import checks, detector, kmeans
from ..operators.scaling import unscaled
from ..operators.silhouette import silhouettes
from ..session import join_small, new_run_path, read_table, scratch_path, store_path, table_path
from ..sources import lines as L
from ..sources import models as M
from ..sources import reviews as R
from ..sources.keyed_table import KeyedTable
from . import models as P

OUTLIER_SCHEMA = ("file_id bigint, line_no bigint, model_id bigint, x double, y double, "
                  "is_small_cluster boolean, is_distant boolean")
MODEL_SCHEMA = ("model_id bigint, file_id bigint, fitted_at timestamp_ntz, k int, x_lo double, x_hi double, "
                "y_lo double, y_hi double, gap_ratio double, distance_ratio double")
CENTRE_SCHEMA = "model_id bigint, cluster_id int, cx double, cy double"
# Files without lines have no outliers; this row of a file names the model its rows come from.
IS_MARK = "line_no IS NULL"


def _saved(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A table of models that earlier runs saved below ``folder``; empty before the first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path(folder, name))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df``, written to the shared folder and read back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh(lines: DataFrame, models: DataFrame, model_centres: DataFrame, store: str) -> DataFrame:
    """Bring the outliers of every file up to date in the tables below ``store``.

    A file is refitted when its current lines changed after its latest model was saved, or
    when that model is missing or not usable. New models are saved in ``store`` and count as
    saved from then on. Then the files whose rows come from another model than their latest
    one are scored, and their rows replaced; others are not touched. A run that dies in
    between is made good by the next one.

    Returns ``file_id, line_no, x, y, refitted, is_small_cluster, is_distant``.
    """
    spark = lines.sparkSession
    current = _written(L.current_parsed(lines).select(
        *L.LINE_KEY, "loaded_at", "reason", "x", "y"), "current-lines")
    points = current.where(F.col("reason") == T.REASON_OK).select(*L.LINE_KEY, "x", "y")

    def known() -> tuple[DataFrame, DataFrame]:
        return (models.select(*M.MODEL_PARAMS).unionByName(
                    _saved(spark, store, "models", MODEL_SCHEMA)).dropDuplicates(["model_id"]),
                M.centres(model_centres.select("model_id", "cluster_id", "cx", "cy").unionByName(
                    _saved(spark, store, "model_centres", CENTRE_SCHEMA))))

    all_models, all_centres = known()
    latest = M.latest_models(all_models)
    usable = P.model_checks(latest, all_centres, current.select("file_id").distinct()).where("usable")
    status = P.refit_status(current, latest).join(
        usable.select("file_id", F.lit(True).alias("usable")), "file_id", "left")
    refit = _written(status.where(F.col("needs_refit") | F.col("usable").isNull()).select(
        "file_id", "n_points", "fitted_at", "last_loaded_at"), "files-to-refit")
    if not refit.where("n_points > 0").isEmpty():
        _fit_and_save(join_small(points, refit, "file_id", "left_semi"), refit, store)
        all_models, all_centres = known()

    table = KeyedTable(spark, os.path.join(store, "outliers"), OUTLIER_SCHEMA, ["file_id"])
    latest = KeyedTable(spark, os.path.join(store, "latest_models"), M.LATEST_SCHEMA, ["file_id"])
    latest.change(all_models, lambda old: M.merge_models(old, all_models))
    in_force = latest.read().select("file_id", "model_id")
    marks = table.read().where(IS_MARK).select("file_id", F.col("model_id").alias("marked"))
    files = current.select("file_id").distinct().join(in_force, "file_id").join(marks, "file_id", "left")
    due = _written(files.where(~F.col("marked").eqNullSafe(F.col("model_id"))).select(
        "file_id", "model_id").unionByName(refit.join(in_force, "file_id").select(
            "file_id", "model_id")).distinct(), "files-to-score")
    if not due.isEmpty():
        scored = P.score_with_models(join_small(points, due, "file_id", "left_semi").drop("model_id"),
                                     all_models.join(due, ["file_id", "model_id"], "left_semi"), all_centres,
                                     P.POINT_COLUMNS)
        rows = scored.where("is_outlier").select(
            "file_id", "line_no", "model_id", "x", "y", "is_small_cluster", "is_distant")
        table.change(due, lambda old: old.join(due, "file_id", "left_anti").unionByName(rows).unionByName(
            due, allowMissingColumns=True))
    return join_small(table.read().where(f"NOT {IS_MARK}"), refit.select("file_id", F.lit(True).alias("_new")),
                      "file_id", "left").select(
        *L.LINE_KEY, "x", "y", F.coalesce("_new", F.lit(False)).alias("refitted"), "is_small_cluster", "is_distant")


def _fit_and_save(points: DataFrame, refit: DataFrame, store: str) -> None:
    """Fit every file of ``points`` anew and append the models to those below ``store``.

    A model counts as saved after all lines that it was fitted on, and after the file's
    earlier models, whatever the clocks that stamped these say.
    """
    trained = detector.train(points, "file_id")
    models, centres = detector.model_rows(trained, "file_id")
    models = join_small(models.withColumnRenamed("fitted_at", "_now"), refit.drop("n_points"), "file_id").withColumn(
        "fitted_at", F.greatest("_now", "last_loaded_at", F.col("fitted_at") + F.expr("INTERVAL 1 SECOND")))
    # Centres first: centres without a model do no harm.
    centres.select("model_id", "cluster_id", "cx", "cy").write.mode("append").parquet(
        table_path(store, "model_centres"))
    models.select(*M.MODEL_PARAMS).write.mode("append").parquet(table_path(store, "models"))
    trained.unpersist()


def refresh_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regular whole run: refit the files that need it, keep the other models, and give
    every file's current outliers. A later run goes on from the tables of this one."""
    tables = (read_table(spark, data_dir, name) for name in ("point_lines", "models", "model_centres"))
    return refresh(*tables, store_path(spark, "refresh_outliers", data_dir))


def explain_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current outlier with the checks that flagged it and the nearest normal cluster."""
    latest = M.latest_models(read_table(spark, data_dir, "models")).drop("n_models")
    return explain(L.clean_points(read_table(spark, data_dir, "point_lines")), latest,
                   read_table(spark, data_dir, "model_centres"))


def explain(points: DataFrame, models: DataFrame, model_centres: DataFrame) -> DataFrame:
    """Library form of :func:`explain_outliers`, for any set of models.

    The nearest centre is searched anew for the outliers alone, among the centres of
    clusters that hold points and are not small.
    """
    assigned = M.assign_to_models(points, models, model_centres).drop("gap_ratio", "distance_ratio").persist()
    params = models.select("model_id", "gap_ratio", "distance_ratio")
    outliers = checks.score(assigned, "model_id", params=params).where("is_outlier").select(
        "model_id", *L.LINE_KEY, "x", "y", "u", "v", "is_small_cluster", "is_distant")
    profile = checks.profile_clusters(assigned, "model_id", params=params)
    normal = M.centres(model_centres).join(
        profile.where(~F.col("is_small_cluster")), ["model_id", "cluster_id"], "left_semi")
    normal = normal.persist()
    near = kmeans.assign(outliers, normal, "model_id").withColumnRenamed("cluster_id", "normal_cluster_id")
    places = join_small(normal, models.select("model_id", "x_lo", "x_hi", "y_lo", "y_hi"), "model_id").select(
        "model_id", F.col("cluster_id").alias("normal_cluster_id"),
        unscaled(F.col("cx"), F.col("x_lo"), F.col("x_hi")).alias("normal_x"),
        unscaled(F.col("cy"), F.col("y_lo"), F.col("y_hi")).alias("normal_y"))
    reason = F.when(F.col("is_small_cluster") & F.col("is_distant"), "both").when(
        F.col("is_small_cluster"), checks.SMALL_CLUSTER).otherwise(checks.DISTANT)
    return join_small(near, places, ["model_id", "normal_cluster_id"]).select(
        *L.LINE_KEY, "model_id", "x", "y", reason.alias("reason"), "normal_cluster_id",
        F.sqrt("sq_dist").alias("distance"), "normal_x", "normal_y")


def model_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: how well its clusters separate the file's current points."""
    models = read_table(spark, data_dir, "models")
    assigned = P._assigned(spark, data_dir, models).select("model_id", "cluster_id", "u", "v").persist()
    return silhouettes(assigned, "model_id").join(models.select("model_id", "file_id"), "model_id").select(
        "model_id", "file_id", "n_points", "n_clusters", "silhouette")


def promote_refit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each file's latest model, and put the refit into service where it matches
    reviewers' verdicts better.

    Saves the models in service, one per file: the refit if it was promoted, under a new
    id, else the present model.
    """
    latest = M.latest_models(read_table(spark, data_dir, "models")).drop("n_models")
    return promote(L.clean_points(read_table(spark, data_dir, "point_lines")), latest,
                   read_table(spark, data_dir, "model_centres"), read_table(spark, data_dir, "point_reviews"),
                   new_run_path(spark, "promote_refit_models"))


def promote(points: DataFrame, models: DataFrame, model_centres: DataFrame, reviews: DataFrame,
            store: str) -> DataFrame:
    """Library form of :func:`promote_refit_models`; ``models`` holds one model per file."""
    now = M.centres(model_centres).join(models.select("model_id"), "model_id", "left_semi")
    refitted = P.refit_centres(points, models, now).select("model_id", "cluster_id", "cx", "cy")
    labels = R.labelled_lines(reviews)
    scores = []
    for name, centres in (("current", now), ("candidate", refitted)):
        scored = P.score_with_models(points, models, centres, L.LINE_KEY).select("model_id", *L.LINE_KEY, "is_outlier")
        label, flag = F.col("label"), F.col("is_outlier")
        hits, misses = F.count_if(label & flag), F.count_if(label != flag)
        scores.append(join_small(scored, labels, L.LINE_KEY).groupBy("model_id").agg(
            F.count(F.lit(1)).alias(f"{name}_n"),
            F.when(hits + misses > 0, 2 * hits / (2 * hits + misses)).otherwise(0.0).alias(f"{name}_f1")))
    verdict = _written(models.join(scores[0], "model_id", "left").join(scores[1], "model_id", "left").select(
        "file_id", "model_id", F.coalesce("current_n", F.lit(0)).cast("long").alias("n_reviewed"), "current_f1",
        "candidate_f1", F.coalesce(F.col("candidate_f1") > F.col("current_f1"), F.lit(False)).alias("promoted")),
        "promotions")
    named = models.join(verdict.select("model_id", "promoted"), "model_id")
    saved, save = named.select(*M.MODEL_PARAMS, "promoted"), F.col("promoted")
    new_id = F.when(save, F.xxhash64("model_id", F.lit("refit"), F.lit(store))).otherwise(F.col("model_id"))
    centres = now.withColumn("promoted", F.lit(False)).unionByName(refitted.withColumn("promoted", F.lit(True)))
    centres.join(saved.select("model_id", "promoted"), ["model_id", "promoted"]).select(
        new_id.alias("model_id"), "cluster_id", "cx", "cy").write.parquet(table_path(store, "model_centres"))
    saved.withColumn("model_id", new_id).withColumn(
        "fitted_at", F.when(save, F.greatest(F.current_timestamp().cast("timestamp_ntz"), F.col("fitted_at")
                                             + F.expr("INTERVAL 1 SECOND"))).otherwise(F.col("fitted_at"))
    ).select(*M.MODEL_PARAMS).write.parquet(table_path(store, "models"))
    return verdict


def outlier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that became outliers, or stopped being outliers, since their file's model was
    saved, each with the cause."""
    latest = M.latest_models(read_table(spark, data_dir, "models")).drop("n_models")
    return changes_since_fit(read_table(spark, data_dir, "point_lines"), latest,
                             read_table(spark, data_dir, "model_centres"))


def changes_since_fit(lines: DataFrame, models: DataFrame, model_centres: DataFrame) -> DataFrame:
    """Library form of :func:`outlier_changes`; ``models`` holds one model per file.

    One pass over the deliveries keeps, per line, its version when the model was saved and
    its version now. Only lines flagged in one of the two scorings meet in a join.
    """
    deliveries = join_small(lines.select(*L.LINE_KEY, "loaded_at", "line"), models.select("file_id", "fitted_at"),
                            "file_id")
    parsed = L.with_point(deliveries)
    version = F.struct("loaded_at", (F.col("reason") == T.REASON_OK).alias("ok"), "x", "y")
    known = F.when(F.col("loaded_at") <= F.col("fitted_at"), F.col("loaded_at"))
    both = _written(parsed.groupBy(*L.LINE_KEY).agg(
        F.max_by(version, known).alias("before"), F.max_by(version, "loaded_at").alias("now"),
        F.max("fitted_at").alias("fitted_at")), "line-versions")
    flagged = []
    for state in ("before", "now"):
        points = both.where(f"{state}.ok").select(*L.LINE_KEY, f"{state}.x", f"{state}.y")
        flagged.append(P.score_with_models(points, models, model_centres, L.LINE_KEY).where("is_outlier").select(
            *L.LINE_KEY, F.lit(state == "now").alias("is_outlier")))
    one = flagged[0].unionByName(flagged[1]).groupBy(*L.LINE_KEY).agg(
        F.count(F.lit(1)).alias("_states"), F.max("is_outlier").alias("is_outlier")).where("_states = 1")
    cause = F.when(F.col("before").isNull(), "arrived").when(
        F.col("now.loaded_at") > F.col("fitted_at"), "corrected").otherwise("shifted")
    return join_small(join_small(both, one, L.LINE_KEY), models.select("file_id", "model_id"), "file_id").select(
        *L.LINE_KEY, "model_id", "now.x", "now.y", "is_outlier", cause.alias("cause"))
