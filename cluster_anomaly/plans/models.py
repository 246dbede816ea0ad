"""Jobs that score files with their saved k-means models.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
and returns a DataFrame. A point is scored once per model of its file; the
model's own thresholds apply unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import checks, kmeans
from ..operators.scaling import unscaled
from ..session import join_small, read_table, store_path, table_path, written
from ..sources import lines as L
from ..sources import models as M
from ..sources import reviews as R
from ..sources.keyed_table import KeyedTable, merge_new_files

# Thresholds tried by the threshold sweep, per check.
SWEEP_GAP_RATIOS = [2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0]
SWEEP_DISTANCE_RATIOS = [4.0, 5.5, 6.0, 8.0, 10.0, 12.0]

# Quantiles of the distance ratio reported per model, and the fixed
# threshold whose tail is counted.
RATIO_QUANTILES = [0.5, 0.9, 0.99, 0.999]
FIXED_DISTANCE_RATIO = 8.0

# Grid of the outlier density plot over the unit square.
DENSITY_CELLS = 20

# Length of each file's review queue, and the number of salted sub-queues
# that are cut to that length before the per-file ranking.
QUEUE_LENGTH = 20
QUEUE_SALT = 64

# Rounds of the refit from saved centres.
REFIT_ROUNDS = 5


def _points(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return L.clean_points(read_table(spark, data_dir, "point_lines"), keep=tuple(keep))


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "models")


def _centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_centres")


def _assigned(spark: SparkSession, data_dir: str, models: DataFrame | None = None,
              keep=()) -> DataFrame:
    models = _models(spark, data_dir) if models is None else models
    return M.assign_to_models(_points(spark, data_dir, keep), models, _centres(spark, data_dir))


def _params() -> list[str]:
    return ["model_id", "gap_ratio", "distance_ratio"]


def _scored(spark: SparkSession, data_dir: str, columns: list[str], models: DataFrame | None = None,
            keep=()) -> DataFrame:
    models = _models(spark, data_dir) if models is None else models
    return score_with_models(_points(spark, data_dir, keep), models, _centres(spark, data_dir), columns)


def score_with_models(points: DataFrame, models: DataFrame, model_centres: DataFrame,
                      columns: list[str] | None = None) -> DataFrame:
    """Library form of :func:`score_file_with_model` over given frames.

    With ``columns``, only these of the points' columns (and of ``u``, ``v``) are kept, so that
    what is written between the steps stays small.
    """
    assigned = M.assign_to_models(points, models, model_centres).drop("gap_ratio", "distance_ratio")
    if columns is not None:
        assigned = assigned.select("model_id", *columns, "cluster_id", "sq_dist")
    return checks.score(assigned, "model_id", params=thresholds(models))


def thresholds(models: DataFrame) -> DataFrame:
    """``model_id, gap_ratio, distance_ratio`` of every model."""
    return models.select(*_params()).dropDuplicates(["model_id"])


POINT_COLUMNS = ["file_id", "line_no", "x", "y"]
SCORED_COLUMNS = ["model_id", "file_id", "line_no", "x", "y", "u", "v", "cluster_id", "n_points",
                  "sq_dist", "mean_sq_dist", "dist_ratio", "is_small_cluster", "is_distant",
                  "is_outlier"]


def score_file_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point of each model's file: nearest centre and both checks."""
    points = _points(spark, data_dir)
    scored = score_with_models(points, _models(spark, data_dir), _centres(spark, data_dir))
    return scored.select(*SCORED_COLUMNS)


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point under every model of its file: nearest centre and
    squared distance in the model's scaled units."""
    return _assigned(spark, data_dir).select(
        "model_id", "file_id", "line_no", "u", "v", "cluster_id", "sq_dist")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per model and cluster (clusters with points only)."""
    return _assigned(spark, data_dir).groupBy("model_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"))


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = _assigned(spark, data_dir)
    params = _models(spark, data_dir).select("model_id", "gap_ratio")
    return checks.profile_clusters(assigned.select("model_id", "cluster_id", "sq_dist"),
                                   "model_id", params=params)


def cluster_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters ranked by size with the next size, the ratio and the small flag."""
    return _profile(spark, data_dir).select(
        "model_id", "cluster_id", "n_points", "size_rank", "next_size", "size_ratio",
        "is_small_cluster")


def first_size_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: where the size profile breaks and what falls after it."""
    profile = _profile(spark, data_dir)
    at_cut = F.col("size_rank") == F.col("cut_rank")
    return profile.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.min("cut_rank").alias("cut_rank"),
        F.min(F.when(at_cut, F.col("n_points"))).alias("cut_size"),
        F.count_if("is_small_cluster").alias("n_small_clusters"),
        F.coalesce(F.sum(F.when(F.col("is_small_cluster"), F.col("n_points"))),
                   F.lit(0).cast("long")).alias("n_small_points"),
    )


def small_cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 1: points in clusters after each model's first size gap."""
    scored = _scored(spark, data_dir, POINT_COLUMNS)
    return scored.where("is_small_cluster").select(
        "model_id", "file_id", "line_no", "x", "y", "cluster_id",
        F.col("n_points").alias("cluster_size"))


def cluster_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and cluster: point count and mean squared distance to the centre."""
    return checks.cluster_stats(_assigned(spark, data_dir), "model_id")


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 2: points far from their centre relative to their cluster's spread."""
    scored = _scored(spark, data_dir, POINT_COLUMNS)
    return scored.where("is_distant").select(
        "model_id", "file_id", "line_no", "x", "y", "cluster_id", "sq_dist", "mean_sq_dist",
        "dist_ratio")


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and check: scored points, flagged points, and whether any."""
    return checks.check_summary(_scored(spark, data_dir, []), "model_id")


def check_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: points flagged by one check only, by both, or by neither."""
    s, d = F.col("is_small_cluster"), F.col("is_distant")
    return _scored(spark, data_dir, []).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(s & ~d).alias("n_small_only"),
        F.count_if(~s & d).alias("n_distant_only"),
        F.count_if(s & d).alias("n_both"),
        F.count_if(~s & ~d).alias("n_neither"),
    )


def model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: k-means cost on the file's current points and empty centres."""
    assigned = _assigned(spark, data_dir)
    per_cluster = assigned.groupBy("model_id", "file_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("cost"))
    per_model = per_cluster.groupBy("model_id", "file_id").agg(
        F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("_used"),
        F.sum("cost").alias("total_sq_dist"))
    n_centres = M.centres(_centres(spark, data_dir)).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_centres"))
    joined = per_model.join(n_centres, "model_id", "left")
    n_c = F.coalesce("n_centres", F.lit(0).cast("long"))
    return joined.select(
        "model_id", "file_id", "n_points", n_c.alias("n_centres"),
        (n_c - F.col("_used")).alias("n_empty"), "total_sq_dist",
        (F.col("total_sq_dist") / F.col("n_points")).alias("mean_sq_dist"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: flagged points and clusters for a range of each check's threshold.

    The size check is evaluated on the per-cluster profile alone; the
    distance check counts per cluster first, then per model, so no distinct
    count over points is needed.
    """
    assigned = written(_assigned(spark, data_dir).select("model_id", "cluster_id", "sq_dist"), "assigned")
    profile = checks.profile_clusters(assigned, "model_id")
    flags = F.array(*[F.struct(F.lit(t).alias("threshold"), checks.small_flag_at(t).alias("flag"))
                      for t in SWEEP_GAP_RATIOS])
    small = profile.select("model_id", "n_points", flags.alias("_f")).select(
        "model_id", "n_points", F.inline("_f")).groupBy("model_id", "threshold").agg(
        F.coalesce(F.sum(F.when(F.col("flag"), F.col("n_points"))), F.lit(0).cast("long"))
        .alias("n_flagged"),
        F.count_if("flag").alias("n_clusters_flagged"),
    ).select("model_id", F.lit(checks.SMALL_CLUSTER).alias("check_name"), "threshold",
             "n_flagged", "n_clusters_flagged")

    stats = profile.select("model_id", "cluster_id", "mean_sq_dist")
    with_ratio = join_small(assigned, stats, ["model_id", "cluster_id"]).withColumn(
        "dist_ratio", checks.distance_ratio_expr())
    per_cluster = with_ratio.groupBy("model_id", "cluster_id").agg(*[
        F.count_if(F.col("dist_ratio") >= t).alias(f"_n{i}")
        for i, t in enumerate(SWEEP_DISTANCE_RATIOS)])
    per_model = per_cluster.groupBy("model_id").agg(*[
        agg for i in range(len(SWEEP_DISTANCE_RATIOS)) for agg in (
            F.sum(f"_n{i}").alias(f"_n{i}"), F.count_if(F.col(f"_n{i}") > 0).alias(f"_c{i}"))])
    distant = per_model.select("model_id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"_n{i}").alias("n_flagged"),
                 F.col(f"_c{i}").alias("n_clusters_flagged"))
        for i, t in enumerate(SWEEP_DISTANCE_RATIOS)])).alias("_r")).select(
        "model_id", F.lit(checks.DISTANT).alias("check_name"), "_r.threshold", "_r.n_flagged",
        "_r.n_clusters_flagged")
    return small.unionByName(distant)


def outlier_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: inliers and outliers per cell of a grid over the unit square."""
    scored = _scored(spark, data_dir, ["u", "v"])
    inside = scored.where(F.col("u").between(0, 1) & F.col("v").between(0, 1))
    return inside.groupBy(
        "model_id",
        F.when(F.col("is_outlier"), F.lit("outlier")).otherwise(F.lit("inlier")).alias("label"),
        kmeans.grid_cell(F.col("u"), DENSITY_CELLS).alias("ix"),
        kmeans.grid_cell(F.col("v"), DENSITY_CELLS).alias("iy"),
    ).agg(F.count(F.lit(1)).alias("n_points"))


def approx_dist_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: approximate quantiles of the distance ratio and the tail at 8."""
    scored = _scored(spark, data_dir, []).where(F.col("dist_ratio").isNotNull())
    per_model = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_ratios"),
        F.percentile_approx("dist_ratio", RATIO_QUANTILES, 10000).alias("_v"),
        F.count_if(F.col("dist_ratio") >= FIXED_DISTANCE_RATIO).alias("n_at_least_8"),
    )
    qs = F.array(*[F.lit(q) for q in RATIO_QUANTILES])
    return per_model.select(
        "model_id", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z"),
        "n_ratios", "n_at_least_8",
    ).select("model_id", F.col("_z.q").alias("q"), "n_ratios", F.col("_z.value").alias("value"),
             "n_at_least_8")


def model_bounds_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: share of the file's current points outside its fitted bounds."""
    under = M.points_under_models(_points(spark, data_dir), _models(spark, data_dir))
    outside = ~(F.col("u").between(0, 1) & F.col("v").between(0, 1))
    return under.groupBy("model_id", "file_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(outside).alias("n_outside"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
    ).select("model_id", "file_id", "n_points", "n_outside",
             (F.col("n_outside") / F.col("n_points")).alias("frac_outside"),
             "x_min", "x_max", "y_min", "y_max")


def centres_in_original_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's centres in original units with their cluster's size and spread."""
    models = _models(spark, data_dir)
    cents = M.centres(_centres(spark, data_dir)).join(
        models.select("model_id", "x_lo", "x_hi", "y_lo", "y_hi"), "model_id")
    profile = _profile(spark, data_dir).select(
        "model_id", "cluster_id", "n_points", "mean_sq_dist", "is_small_cluster")
    joined = cents.join(profile, ["model_id", "cluster_id"], "left")
    return joined.select(
        "model_id", "cluster_id",
        unscaled(F.col("cx"), F.col("x_lo"), F.col("x_hi")).alias("x"),
        unscaled(F.col("cy"), F.col("y_lo"), F.col("y_hi")).alias("y"),
        F.coalesce("n_points", F.lit(0).cast("long")).alias("n_points"),
        "mean_sq_dist",
        F.coalesce("is_small_cluster", F.lit(False)).alias("is_small_cluster"),
    )


def kmeans_update_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd update per model from its saved centres."""
    assigned = _assigned(spark, data_dir)
    sums = kmeans.cluster_sums(assigned, "model_id")
    cents = M.centres(_centres(spark, data_dir))
    step = kmeans.update_centres(cents, sums, "model_id")
    return step.select("model_id", "cluster_id", "n_points", "new_cx", "new_cy", "moved")


def refit_centres(points: DataFrame, models: DataFrame, centres: DataFrame) -> DataFrame:
    """The centres of each model after ``REFIT_ROUNDS`` Lloyd rounds on its file's points."""
    under = M.points_under_models(points, models).select("model_id", "u", "v")
    # A negative tolerance never stops early: exactly REFIT_ROUNDS rounds run.
    return kmeans.lloyd(under, centres, key="model_id", max_iter=REFIT_ROUNDS, tol=-1.0)


def refit_from_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five Lloyd rounds from each model's saved centres, then both checks per cluster."""
    models = _models(spark, data_dir)
    points = kmeans.persist_points(_points(spark, data_dir))
    final = refit_centres(points, models, M.centres(_centres(spark, data_dir))).select(
        "model_id", "cluster_id", "cx", "cy")
    flags = score_with_models(points, models, final, []).groupBy("model_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("is_small_cluster").alias("n_small"),
        F.count_if("is_distant").alias("n_distant"),
    )
    out = final.join(flags, ["model_id", "cluster_id"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "model_id", "cluster_id", "cx", "cy",
        F.coalesce("n_points", zero).alias("n_points"),
        F.coalesce("n_small", zero).alias("n_small"),
        F.coalesce("n_distant", zero).alias("n_distant"),
    )


def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of each saved model before use: centres, bounds and file lines."""
    files = read_table(spark, data_dir, "point_lines").select("file_id").distinct()
    return model_checks(_models(spark, data_dir), _centres(spark, data_dir), files)


def model_checks(models: DataFrame, model_centres: DataFrame, files: DataFrame) -> DataFrame:
    """Library form of :func:`validate_models`; ``files`` are those with lines."""
    cents = M.centres(model_centres)
    # A centre coincides when a centre of lower id has the same coordinates:
    # group by coordinates and count all but the lowest id of each group.
    same = cents.groupBy("model_id", "cx", "cy").agg(F.count(F.lit(1)).alias("m"))
    per_model = same.groupBy("model_id").agg(
        F.sum("m").alias("n_centres"), F.sum(F.col("m") - 1).alias("n_coinciding"))
    joined = models.join(per_model, "model_id", "left").join(
        files.select("file_id", F.lit(True).alias("_has")), "file_id", "left")
    zero = F.lit(0).cast("long")
    n_c = F.coalesce("n_centres", zero)
    inverted = (F.col("x_hi") < F.col("x_lo")) | (F.col("y_hi") < F.col("y_lo"))
    has_lines = F.coalesce("_has", F.lit(False))
    return joined.select(
        "model_id", "file_id", "k", n_c.alias("n_centres"), (n_c == F.col("k")).alias("k_matches"),
        F.coalesce("n_coinciding", zero).alias("n_coinciding"),
        (F.col("x_hi") == F.col("x_lo")).alias("constant_x"),
        (F.col("y_hi") == F.col("y_lo")).alias("constant_y"),
        inverted.alias("inverted"), has_lines.alias("has_lines"),
        ((n_c > 0) & ~inverted & has_lines).alias("usable"),
    )


def latest_model_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's current model: the latest saved one, with the model count.

    It is kept in a table keyed by file, into which a call merges the files of ``models`` that
    it has not seen.
    """
    table = KeyedTable(spark, store_path(spark, "latest_model_per_file", data_dir), M.LATEST_SCHEMA, ["file_id"])
    latest = merge_new_files(table, table_path(data_dir, "models"), M.merge_models)
    return latest.select("file_id", "model_id", "fitted_at", "k", "gap_ratio", "distance_ratio",
                         F.size("model_ids").cast("long").alias("n_models"))


def files_needing_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose current lines changed after their latest model, or without one."""
    current = L.current_parsed(read_table(spark, data_dir, "point_lines"))
    return refit_status(current, M.latest_models(_models(spark, data_dir)))


def refit_status(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Library form of :func:`files_needing_refit` over parsed current lines and latest models."""
    with_model = join_small(current, latest.select("file_id", "model_id", "fitted_at"), "file_id", "left")
    changed = F.col("fitted_at").isNull() | (F.col("loaded_at") > F.col("fitted_at"))
    per_file = with_model.groupBy("file_id").agg(
        F.first("model_id", ignorenulls=True).alias("model_id"),
        F.first("fitted_at", ignorenulls=True).alias("fitted_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason") == "ok").alias("n_points"),
        F.count_if(changed).alias("n_changed"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_file.select(
        "file_id", "model_id", "fitted_at", "n_lines", "n_points", "n_changed", "last_loaded_at",
        (F.col("model_id").isNull() | (F.col("n_changed") > 0)).alias("needs_refit"))


def _latest_scored(spark: SparkSession, data_dir: str, columns: list[str], keep=()) -> DataFrame:
    latest = M.latest_models(_models(spark, data_dir)).drop("n_models")
    return _scored(spark, data_dir, columns, latest, keep)


def outlier_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and month of measurement: share of points the latest models flag."""
    scored = _latest_scored(spark, data_dir, ["file_id", "observed_at"], keep=("observed_at",))
    files = read_table(spark, data_dir, "point_files").select("file_id", "source")
    joined = join_small(scored, files, "file_id", "left")
    per = joined.groupBy("source", F.trunc(F.col("observed_at").cast("date"), "month")
                         .alias("obs_month")).agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("is_small_cluster").alias("n_small"),
        F.count_if("is_distant").alias("n_distant"),
        F.count_if("is_outlier").alias("n_outliers"),
    )
    return per.withColumn("outlier_rate", F.col("n_outliers") / F.col("n_points"))


def model_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of consecutive models of a file: how their outlier flags agree.

    Each scored point is emitted once for the pair where its model is the
    newer one and once where it is the older one; grouping by ``(pair,
    line)`` lines the two verdicts up without a join of point sets.
    """
    models = _models(spark, data_dir)
    order = Window.partitionBy("file_id").orderBy("fitted_at", "model_id")
    pairs = models.select("file_id", "model_id",
                          F.lag("model_id").over(order).alias("model_a")).where(
        F.col("model_a").isNotNull()).select("file_id", "model_a",
                                             F.col("model_id").alias("model_b"))
    roles = pairs.select("model_b", F.col("model_a").alias("model_id"), F.lit("a").alias("role")
                         ).unionByName(pairs.select("model_b", F.col("model_b").alias("model_id"),
                                                    F.lit("b").alias("role")))
    scored = _scored(spark, data_dir, ["file_id", "line_no"]).select("model_id", "file_id", "line_no", "is_outlier")
    tagged = join_small(scored, roles, "model_id")
    per_line = tagged.groupBy("model_b", "file_id", "line_no").agg(
        F.max(F.when(F.col("role") == "a", F.col("is_outlier"))).alias("fa"),
        F.max(F.when(F.col("role") == "b", F.col("is_outlier"))).alias("fb"),
    ).where(F.col("fa").isNotNull() & F.col("fb").isNotNull())
    per_pair = per_line.groupBy("model_b", "file_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("fa") & F.col("fb")).alias("n_both"),
        F.count_if(F.col("fa") & ~F.col("fb")).alias("n_only_a"),
        F.count_if(~F.col("fa") & F.col("fb")).alias("n_only_b"),
    )
    out = pairs.join(per_pair, ["model_b", "file_id"], "left")
    zero = F.lit(0).cast("long")
    both, oa, ob = (F.coalesce(c, zero) for c in ("n_both", "n_only_a", "n_only_b"))
    denom = both + oa + ob
    return out.select(
        "file_id", "model_a", "model_b", F.coalesce("n_points", zero).alias("n_points"),
        both.alias("n_both"), oa.alias("n_only_a"), ob.alias("n_only_b"),
        F.when(denom > 0, both / denom).alias("jaccard"),
    )


def review_queue_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the unreviewed points its latest model finds most unusual.

    Candidates are first cut to the queue length within salted sub-groups
    of each file, so the final per-file ranking sees at most ``QUEUE_SALT *
    QUEUE_LENGTH`` rows even for the largest file.
    """
    scored = _latest_scored(spark, data_dir, POINT_COLUMNS).where("is_outlier")
    reviewed = R.latest_verdicts(read_table(spark, data_dir, "point_reviews")).select(
        "file_id", "line_no")
    candidates = scored.join(reviewed, ["file_id", "line_no"], "left_anti")
    rank_order = [F.desc("is_small_cluster"), F.desc_nulls_last("dist_ratio"), F.asc("line_no")]
    salted = candidates.withColumn("_salt", F.pmod(F.xxhash64("line_no"), F.lit(QUEUE_SALT)))
    local = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("file_id", "_salt").orderBy(*rank_order))).where(
        F.col("_r") <= QUEUE_LENGTH)
    ranked = local.withColumn("queue_rank", F.row_number().over(
        Window.partitionBy("file_id").orderBy(*rank_order)).cast("int")).where(
        F.col("queue_rank") <= QUEUE_LENGTH)
    return ranked.select("file_id", "queue_rank", "line_no", "model_id", "x", "y",
                         "is_small_cluster", "dist_ratio")
