"""The whole detector over many point sets at once.

For every group (a file, a detection request, or one whole table) the
detector

1. finds the group's axis bounds and point count in one aggregate,
2. rescales its points to the unit square,
3. picks ``k`` from the point count (or takes it from the caller),
4. trains reproducible k-means: one candidate per occupied cell of a 64 by
   64 grid, farthest-first seeds among them, then Lloyd rounds with
   order-free fixed-point means,
5. assigns every point to its nearest final centre, and
6. applies the small-cluster and distance checks.

Each step is a Spark aggregate, join or projection keyed by the group, so
all groups train in the same jobs and a group holding a large share of the
rows is spread over every task: only per-cell and per-cluster summaries are
ever shuffled. The caller's session settings are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import (DEFAULT_DISTANCE_RATIO, DEFAULT_GAP_RATIO, DEFAULT_MAX_ITER, DEFAULT_SEED,
                DEFAULT_TOLERANCE)
from ..functions import text as T
from ..session import join_small
from . import checks, kmeans, random_start, scaling

SCORED_COLUMNS = ["line_no", "x", "y", "u", "v", "cluster_id", "n_points", "sq_dist",
                  "mean_sq_dist", "dist_ratio", "is_small_cluster", "is_distant", "is_outlier"]


@dataclass
class Training:
    """Trained models of all groups.

    ``centres``: the trained centres per group. ``bounds``: per group point count,
    axis bounds and k. ``scaled``: the cached points with their scaled coordinates.
    """

    scaled: DataFrame
    centres: DataFrame
    bounds: DataFrame

    def unpersist(self) -> None:
        for df in (self.scaled, self.centres, self.bounds):
            df.unpersist()


@dataclass
class Detection:
    """Result of a detector run: ``scored`` holds one row per point with both flags."""

    scored: DataFrame
    training: Training

    @property
    def centres(self) -> DataFrame:
        return self.training.centres

    @property
    def bounds(self) -> DataFrame:
        return self.training.bounds

    def unpersist(self) -> None:
        self.training.unpersist()


def prepare(points: DataFrame, key: str, k: int | None = None,
            params: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Bounds, k and scaled points per group.

    Returns ``(bounds, scaled)``; ``bounds`` holds ``key, n_points, x_lo,
    x_hi, y_lo, y_hi, k`` (k from ``params`` when it carries one, else
    ``k``, else the count rule); ``scaled`` adds ``u, v`` to ``points``.
    """
    bounds = scaling.fit_bounds(points, key)
    if params is not None and "k" in params.columns:
        bounds = bounds.join(params.select(key, F.col("k").alias("_k")), key, "left").withColumn(
            "k", F.coalesce(F.col("_k"), T.k_rule("n_points"))).drop("_k")
    elif k is not None:
        bounds = bounds.withColumn("k", F.lit(int(k)))
    else:
        bounds = bounds.withColumn("k", T.k_rule("n_points"))
    bounds = bounds.persist()
    n_groups = bounds.count()
    scaled = scaling.with_scaled(join_small(points, bounds.drop("k", "n_points"), key,
                                            small_rows=n_groups))
    return bounds, scaled


def fit_reproducible(scaled: DataFrame, bounds: DataFrame, key: str,
                     max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOLERANCE,
                     params: DataFrame | None = None) -> DataFrame:
    """Reproducible k-means per group: grid candidates, farthest-first seeds,
    Lloyd rounds. ``params`` may carry a per-group ``max_iter``."""
    candidates = kmeans.seed_candidates(scaled, key)
    seeds = kmeans.farthest_first_seeds(candidates, bounds.select(key, "k"), key)
    if params is not None and "max_iter" in params.columns:
        seeds = seeds.join(params.select(key, "max_iter"), key, "left").withColumn(
            "max_iter", F.coalesce(F.col("max_iter"), F.lit(int(max_iter))))
    return kmeans.lloyd(scaled, seeds, key=key, max_iter=max_iter, tol=tol)


def fit_random(scaled: DataFrame, bounds: DataFrame, key: str, max_iter: int = DEFAULT_MAX_ITER,
               tol: float = DEFAULT_TOLERANCE, params: DataFrame | None = None,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """K-means per group from a random start. ``params`` may carry a per-group ``seed`` and
    ``max_iter``."""
    asked = bounds.select(key, "k")
    if params is not None:
        asked = asked.join(params.select(key, *(c for c in ("seed", "max_iter") if c in params.columns)), key, "left")
    seeds = random_start.random_seeds(scaled, asked, key, seed)
    if "max_iter" in asked.columns:
        seeds = seeds.join(asked.select(key, F.coalesce("max_iter", F.lit(int(max_iter))).alias("max_iter")), key)
    return kmeans.lloyd(scaled, seeds, key=key, max_iter=max_iter, tol=tol)


def train(points: DataFrame, key: str = "file_id", k: int | None = None,
          max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOLERANCE,
          params: DataFrame | None = None) -> Training:
    """Train k-means on every group of ``points`` (see :func:`detect`)."""
    # The input is read once: bounds and scaled points both come from this
    # cache, which is released once the scaled points are materialised.
    points = kmeans.persist_points(points)
    bounds, scaled = prepare(points, key, k, params)
    scaled = kmeans.persist_points(scaled, key)
    scaled.count()
    points.unpersist()
    if params is not None and "seed" in params.columns:
        numbered = ["line_no"] if "line_no" in scaled.columns else []
        centres = fit_random(scaled.select(key, *numbered, "u", "v"), bounds, key, max_iter, tol, params)
    else:
        centres = fit_reproducible(scaled.select(key, "u", "v"), bounds, key, max_iter, tol, params)
    return Training(scaled, centres.persist(), bounds)


def detect(
    points: DataFrame,
    key: str = "file_id",
    k: int | None = None,
    gap_ratio: float = DEFAULT_GAP_RATIO,
    distance_ratio: float = DEFAULT_DISTANCE_RATIO,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOLERANCE,
    params: DataFrame | None = None,
) -> Detection:
    """Run the whole detector on every group of ``points``.

    ``points`` needs ``key, x, y`` with finite coordinates (see
    :func:`cluster_anomaly.sources.lines.clean_points`); other columns pass
    through. ``params`` optionally gives per-group ``k``, ``gap_ratio``,
    ``distance_ratio`` and ``max_iter``; missing values fall back to the
    arguments. If it has a ``seed``, training starts at random from it, else from the
    farthest-first seeds. The scaled points stay cached until :meth:`Detection.unpersist`.
    """
    if gap_ratio <= 1:
        raise ValueError("gap_ratio must exceed 1")
    trained = train(points, key, k, max_iter, tol, params)
    assigned = kmeans.assign(
        trained.scaled, trained.centres.select(key, "cluster_id", "cx", "cy"), key, strategy="auto",
        n_centres=trained.centres.count(),
        max_group_centres=int(trained.bounds.agg(F.max("k")).first()[0] or 0))
    thresholds = None
    if params is not None:
        thresholds = params.select(
            key,
            F.coalesce(F.col("gap_ratio") if "gap_ratio" in params.columns else F.lit(None),
                       F.lit(float(gap_ratio))).cast("double").alias("gap_ratio"),
            F.coalesce(F.col("distance_ratio") if "distance_ratio" in params.columns
                       else F.lit(None), F.lit(float(distance_ratio))).cast("double")
            .alias("distance_ratio"),
        )
    scored = checks.score(assigned, key, gap_ratio, distance_ratio, params=thresholds)
    scored = scored.drop("x_lo", "x_hi", "y_lo", "y_hi")
    return Detection(scored, trained)


def model_rows(trained: Training, key: str, gap_ratio: float = DEFAULT_GAP_RATIO,
               distance_ratio: float = DEFAULT_DISTANCE_RATIO) -> tuple[DataFrame, DataFrame]:
    """The trained centres as saved-model tables: ``(models, model_centres)``.

    ``model_id`` is a hash of the group and the time of saving, so models of later
    runs never share one. Centres keep their full precision.
    """
    # One fixed time, so that both tables name the same models when they are written.
    now = F.lit(f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
    model_id = F.xxhash64(F.col(key), now).alias("model_id")
    models = trained.bounds.select(
        model_id, key, now.alias("fitted_at"), "k", "n_points", "x_lo", "x_hi", "y_lo", "y_hi",
        F.lit(float(gap_ratio)).alias("gap_ratio"), F.lit(float(distance_ratio)).alias("distance_ratio"))
    centres = trained.centres.select(model_id, key, "cluster_id", "cx", "cy", "n_points", "iterations",
                                     "converged")
    return models, centres


def outlier_lists(scored: DataFrame, key: str) -> DataFrame:
    """Flagged points as the original job reports them, one row per check:
    ``key, check_name, line_no, x, y, text`` with text ``(x,y)``."""
    small = scored.where("is_small_cluster").select(
        key, F.lit(checks.SMALL_CLUSTER).alias("check_name"), *_point_cols(scored))
    distant = scored.where("is_distant").select(
        key, F.lit(checks.DISTANT).alias("check_name"), *_point_cols(scored))
    both = small.unionByName(distant)
    return both.withColumn("text", point_text("x", "y", parenthesised=True))


def _point_cols(scored: DataFrame) -> list[str]:
    return [c for c in ("line_no", "x", "y") if c in scored.columns]


def point_text(x: str, y: str, parenthesised: bool = False) -> F.Column:
    """``x,y`` text of a point, or ``(x,y)``; doubles print as Java does."""
    body = F.concat(F.col(x).cast("string"), F.lit(","), F.col(y).cast("string"))
    return F.concat(F.lit("("), body, F.lit(")")) if parenthesised else body
