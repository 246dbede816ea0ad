"""Jobs that compare the detector with reviewers' verdicts.

Reviewed lines are few next to the points, but their number still grows
with the data, so they are joined through :func:`join_small`, which only
broadcasts after counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import DEFAULT_DISTANCE_RATIO, DEFAULT_GAP_RATIO
from ..operators import checks
from ..session import join_small, persist_small, read_table
from ..sources import lines as L
from ..sources import models as M
from ..sources import reviews as R
from . import models as P

# Thresholds tried when learning them from reviews.
LEARN_GAP_RATIOS = [2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0]
LEARN_DISTANCE_RATIOS = [4.0, 5.5, 6.0, 8.0, 10.0, 12.0]


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_reviews")


def review_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable verdict per reviewed line, with counts, disagreement and
    whether the line's current version has a point."""
    latest = R.latest_verdicts(_reviews(spark, data_dir))
    # Only reviewed lines are parsed.
    lines = join_small(read_table(spark, data_dir, "point_lines"), latest.select(*R.LINE_KEY), R.LINE_KEY, "left_semi")
    current = L.current_parsed(lines).select(
        *R.LINE_KEY, (F.col("reason") == "ok").alias("has_point"))
    joined = latest.join(current, R.LINE_KEY, "left")
    return joined.select(
        *R.LINE_KEY, "verdict", "n_reviews", "n_reviewers", "conflicting",
        F.coalesce("has_point", F.lit(False)).alias("has_point"),
    )


def _confusion(flag: F.Column, label: F.Column) -> list[F.Column]:
    return [
        F.count_if(label & flag).alias("tp"),
        F.count_if(~label & flag).alias("fp"),
        F.count_if(label & ~flag).alias("fn"),
        F.count_if(~label & ~flag).alias("tn"),
    ]


def _assigned_labelled(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    """Every labelled point under every model of its file, with its label. Only labelled lines are parsed."""
    labels, n_labels = persist_small(labels)
    lines = join_small(read_table(spark, data_dir, "point_lines"), labels.select(*R.LINE_KEY), R.LINE_KEY, "left_semi",
                       small_rows=n_labels)
    assigned = M.assign_to_models(L.clean_points(lines), read_table(spark, data_dir, "models"),
                                  read_table(spark, data_dir, "model_centres"))
    return join_small(assigned.select("model_id", *R.LINE_KEY, "cluster_id", "sq_dist"), labels, R.LINE_KEY,
                      small_rows=n_labels)


def detector_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: confusion counts, precision and recall against verdicts.

    The clusters' statistics need all points, the flags only the labelled ones.
    """
    params = P.thresholds(read_table(spark, data_dir, "models"))
    profile = checks.profile_clusters(P._assigned(spark, data_dir).select("model_id", "cluster_id", "sq_dist"),
                                      "model_id", params=params)
    labelled = _assigned_labelled(spark, data_dir, R.labelled_lines(_reviews(spark, data_dir)))
    joined = checks.flag_points(labelled, profile, "model_id", params=params)
    counts = joined.groupBy("model_id").agg(*_confusion(F.col("is_outlier"), F.col("label")))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "model_id", "tp", "fp", "fn", "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision_val"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall_val"),
    )


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: how often their decisive verdicts agree with others'."""
    return R.reviewer_agreement(_reviews(spark, data_dir))


def threshold_counts(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    """Confusion counts of every candidate pair of thresholds over the reviewed points:
    ``by, gap_ratio, distance_ratio, n, tp, fp, fn``.

    ``by`` may name the point's ``source`` and the ``month`` of its verdict. The size check
    depends only on the per-cluster profile, so each gap ratio is evaluated once per cluster;
    the distance check needs only each labelled point's distance ratio. Every pair's
    counts are then conditional counts in one aggregate over the labelled points.
    """
    stats = checks.cluster_stats(P._assigned(spark, data_dir), "model_id")
    profile = checks.size_profile(stats, "model_id", F.lit(LEARN_GAP_RATIOS[0]))
    small_flags = profile.select(
        "model_id", "cluster_id", "mean_sq_dist",
        *[checks.small_flag_at(g).alias(f"_g{i}") for i, g in enumerate(LEARN_GAP_RATIOS)],
    )
    labels = R.labelled_lines(_reviews(spark, data_dir)).withColumn(
        "month", F.trunc(F.col("reviewed_at").cast("date"), "month"))
    labelled = _assigned_labelled(spark, data_dir, labels)
    labelled = join_small(labelled, small_flags, ["model_id", "cluster_id"])
    labelled = labelled.withColumn("dist_ratio", checks.distance_ratio_expr())
    files = read_table(spark, data_dir, "point_files").select("file_id", "source")
    labelled = join_small(labelled, files, "file_id", "left")
    label = F.col("label")
    aggs, options = [F.count(F.lit(1)).alias("n")], []
    for i, g in enumerate(LEARN_GAP_RATIOS):
        for j, d in enumerate(LEARN_DISTANCE_RATIOS):
            flag = F.col(f"_g{i}") | F.coalesce(F.col("dist_ratio") >= d, F.lit(False))
            counts = {"tp": label & flag, "fp": ~label & flag, "fn": label & ~flag}
            aggs += [F.count_if(c).alias(f"{name}{i}_{j}") for name, c in counts.items()]
            options.append(F.struct(F.lit(g).alias("gap_ratio"), F.lit(d).alias("distance_ratio"),
                                    *[F.col(f"{name}{i}_{j}").alias(name) for name in counts]))
    return labelled.groupBy(*by).agg(*aggs).select(*by, "n", F.inline(F.array(*options)))


def f1_score(tp: F.Column, fp: F.Column, fn: F.Column) -> F.Column:
    denom = 2 * tp + fp + fn
    return F.when(denom > 0, 2 * tp / denom).otherwise(F.lit(0.0))


def learn_thresholds_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending source: the threshold pair with the best F1 on reviewed points."""
    counts = threshold_counts(spark, data_dir, ["source"])
    best = counts.withColumn("f1", f1_score(F.col("tp"), F.col("fp"), F.col("fn"))).groupBy("source", "n").agg(
        F.max(F.struct("f1", "gap_ratio", "distance_ratio", "tp", "fp", "fn")).alias("_b"))
    return best.select("source", "_b.gap_ratio", "_b.distance_ratio", "_b.f1", "_b.tp",
                       "_b.fp", "_b.fn", F.col("n").alias("n_labelled"))


def backtest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and month of review: the F1 of thresholds learned from earlier months
    against that of the original ones, 5 and 8.

    The counts of earlier months are running sums over one row per month and pair, so no
    point is read again for each month.
    """
    earlier = Window.partitionBy("source", "gap_ratio", "distance_ratio").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = threshold_counts(spark, data_dir, ["source", "month"])
    counts = counts.withColumns({f"past_{c}": F.sum(c).over(earlier) for c in ("n", "tp", "fp", "fn")})
    learned = F.when(F.col("past_n") > 0, F.struct(
        f1_score(F.col("past_tp"), F.col("past_fp"), F.col("past_fn")).alias("past_f1"), "gap_ratio",
        "distance_ratio", "f1"))
    default = (F.col("gap_ratio") == DEFAULT_GAP_RATIO) & (F.col("distance_ratio") == DEFAULT_DISTANCE_RATIO)
    return counts.withColumn("f1", f1_score(F.col("tp"), F.col("fp"), F.col("fn"))).groupBy("source", "month").agg(
        F.max(learned).alias("_b"), F.coalesce(F.max("past_n"), F.lit(0)).cast("long").alias("n_train"),
        F.max("n").alias("n_test"), F.max(F.when(default, F.col("f1"))).alias("default_f1"),
    ).select("source", F.col("month").alias("test_month"), "_b.gap_ratio", "_b.distance_ratio", "n_train", "n_test",
             F.col("_b.f1").alias("learned_f1"), "default_f1")
