"""Refreshing, explaining, comparing and promoting models, on rows written by hand and on small tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cluster_anomaly.operators import kmeans, silhouette
from cluster_anomaly.plans import models as model_jobs, upkeep
from cluster_anomaly.session import OUTPUT_DIR_CONF
from cluster_anomaly.sources import lines as L

LINES = "file_id long, line_no long, observed_at timestamp_ntz, loaded_at timestamp_ntz, line string"
MODEL = ("model_id long, file_id long, fitted_at string, k int, x_lo double, x_hi double, y_lo double, "
         "y_hi double, gap_ratio double, distance_ratio double")
CENTRE = "model_id long, cluster_id int, cx double, cy double"


def plain_silhouette(u, v, cluster):
    """Mean silhouette from all pairs of points."""
    d = (u[:, None] - u) ** 2 + (v[:, None] - v) ** 2
    total = 0.0
    for i, own in enumerate(cluster):
        if (cluster == own).sum() > 1:
            a = d[i, cluster == own].sum() / ((cluster == own).sum() - 1)
            b = min(d[i, cluster == c].mean() for c in set(cluster) - {own})
            total += (b - a) / max(a, b) if a != b else 0.0
    return total / len(u)


def test_silhouette_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "TASK_POINTS", 40)
    rng = np.random.default_rng(9)
    rows, expected = [], {}
    for group, (n_clusters, far) in enumerate([(1, 0), (2, 0), (5, 0), (4, 1e4), (3, 0)]):
        cluster = np.concatenate([rng.integers(0, n_clusters, 90), np.arange(n_clusters)]) * 3
        u, v = rng.normal(size=(2, len(cluster))) * 0.2 + cluster / 9 + far
        if group == 4:  # equal points, and a cluster of one
            u, v, cluster = np.ones(7), np.ones(7), np.array([0, 0, 0, 3, 3, 3, 6])
        rows += [(group, int(c), float(a), float(b)) for c, a, b in zip(cluster, u, v)]
        expected[group] = None if n_clusters == 1 else plain_silhouette(u, v, cluster)
    assigned = spark.createDataFrame(rows, "model_id long, cluster_id int, u double, v double").repartition(5)
    for r in silhouette.silhouettes(assigned, "model_id").collect():
        assert r.silhouette == (expected[r.model_id] and pytest.approx(expected[r.model_id], rel=1e-6))
        assert r.n_points == sum(row[0] == r.model_id for row in rows)


def test_explained_outliers(spark):
    """A dense cluster, another as near to the remote points, a small one, and a distant point."""
    xy = [(1.0 + i % 2 / 10, 1.0) for i in range(40)] + [(5.0, 1.0)] * 40 + [(3.0, 9.0), (3.0, 9.0)] + [(1.0, 3.0)]
    points = spark.createDataFrame([(7, i, *p) for i, p in enumerate(xy)], "file_id long, line_no long, x double, y double")
    models = spark.createDataFrame([(70, 7, "2026-01-01", 4, 0.0, 10.0, 0.0, 20.0, 5.0, 8.0)], MODEL)
    # Centre 3 has no points, so it is no normal cluster although it lies nearest.
    centres = spark.createDataFrame([(70, 0, 0.1, 0.05), (70, 1, 0.5, 0.05), (70, 2, 0.3, 0.45), (70, 3, 0.3, 0.46)], CENTRE)
    found = {r.line_no: r for r in upkeep.explain(points, models, centres).collect()}
    assert set(found) == {80, 81, 82}
    for line in (80, 81):  # as far from centre 0 as from centre 1
        r = found[line]
        assert (r.reason, r.normal_cluster_id, r.normal_x, r.normal_y) == ("small_cluster", 0, 1.0, 1.0)
        assert r.distance == pytest.approx(np.hypot(0.2, 0.4))
    assert (found[82].reason, found[82].normal_cluster_id) == ("distant", 0)
    assert found[82].distance == pytest.approx(0.1)


def test_better_refits_are_promoted(spark, tmp_path):
    """Of two equal files, only the one whose reviewers agree with the refit gets a new model."""
    xy = [(i % 10 / 100, i // 10 / 100) for i in range(100)] + [(0.9 + i % 10 / 100, 0.9) for i in range(100)] + [(0.6, 0.5)]
    points = spark.createDataFrame([(f, i, *p) for f in (1, 2, 3) for i, p in enumerate(xy)],
                                   "file_id long, line_no long, x double, y double")
    models = spark.createDataFrame([(10 * f, f, "2026-01-01", 2, 0.0, 1.0, 0.0, 1.0, 5.0, 8.0) for f in (1, 2, 3, 4)],
                                   MODEL).withColumn("fitted_at", F.col("fitted_at").cast("timestamp_ntz"))
    # Both centres start far off, so that at first no point stands out.
    centres = spark.createDataFrame([(10 * f, c, x, x) for f in (1, 2, 3, 4) for c, x in enumerate((0.3, 0.7))], CENTRE)
    verdicts = [(1, 200, "outlier"), (1, 3, "inlier"), (2, 200, "inlier"), (2, 3, "inlier")]
    reviews = spark.createDataFrame([(i, *v, "r", None) for i, v in enumerate(verdicts)],
                                    "review_id long, file_id long, line_no long, verdict string, reviewer string, "
                                    "reviewed_at timestamp_ntz")
    store = str(tmp_path / "service")
    found = {r.file_id: r for r in upkeep.promote(points, models, centres, reviews, store).collect()}
    assert [found[f].n_reviewed for f in (1, 2, 3, 4)] == [2, 2, 0, 0]
    assert (found[1].current_f1, found[1].candidate_f1, found[1].promoted) == (0.0, 1.0, True)
    assert (found[2].promoted, found[3].current_f1, found[3].promoted, found[4].promoted) == (False, None, False, False)
    saved = spark.read.parquet(os.path.join(store, "models.parquet"))
    in_service = {r.file_id: r.model_id for r in saved.collect()}
    assert in_service[1] != 10 and [in_service[f] for f in (2, 3, 4)] == [20, 30, 40]
    scored = model_jobs.score_with_models(points, saved, spark.read.parquet(os.path.join(store, "model_centres.parquet")))
    assert [tuple(r) for r in scored.where("is_outlier").select("file_id", "line_no").collect()] == [(1, 200)]


@pytest.fixture
def outputs(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    yield tmp_path
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_refresh_follows_changed_lines(spark, outputs):
    """A corrected file is fitted again, one that loses all its points loses its outliers."""
    day = "2030-01-0%d"  # later than any clock that stamps a model
    dense = [(f, i, f"{i % 10},{i // 10}") for f in (1, 2) for i in range(100)] + [(1, 100, "900,900"), (2, 100, "900,900")]

    def table(rows, loaded):
        return spark.createDataFrame([(f, n, None, loaded, t) for f, n, t in rows], LINES.replace(
            "timestamp_ntz", "string")).select("file_id", "line_no", *(
                F.col(c).cast("timestamp_ntz").alias(c) for c in ("observed_at", "loaded_at")), "line")

    models = spark.createDataFrame([], MODEL.replace("fitted_at string", "fitted_at timestamp_ntz"))
    centres, store = spark.createDataFrame([], CENTRE), str(outputs / "store")
    run = lambda lines: {tuple(r) for r in upkeep.refresh(lines, models, centres, store).select(
        "file_id", "line_no", "refitted").collect()}
    lines = table(dense, day % 1)
    first = run(lines)
    assert {f for f, _, _ in first} == {1, 2} and all(r[2] for r in first)
    assert run(lines) == {(f, n, False) for f, n, _ in first}
    gone = lines.union(table([(2, i, "none") for i in range(101)], day % 2))
    assert run(gone) == {(f, n, False) for f, n, _ in first if f == 1}
    more = gone.union(table([(1, 101, "-900,900")], day % 3))
    assert {r[2] for r in run(more)} == {True}
