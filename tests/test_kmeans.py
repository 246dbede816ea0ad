"""Reproducible k-means and model scoring against a plain NumPy version
written from the stated rules, one file or model at a time."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cluster_anomaly.operators import checks, detector, kmeans
from cluster_anomaly.plans import lines as line_jobs
from cluster_anomaly.plans import models as model_jobs
from cluster_anomaly.sources import lines as L

from compare import assert_same_rows

SCALE = 1 << 30


def k_rule(n):
    if n < 10000:
        return 100
    if n < 50000:
        return 500
    return min(500 + n // 1000, 2000)


def scale(values):
    lo, hi = values.min(), values.max()
    return np.full(len(values), 0.5) if hi == lo else (values - lo) / (hi - lo)


def nearest(u, v, cx, cy):
    d = (u[:, None] - cx[None, :]) * (u[:, None] - cx[None, :]) \
        + (v[:, None] - cy[None, :]) * (v[:, None] - cy[None, :])
    j = np.argmin(d, axis=1)
    return j, d[np.arange(len(u)), j]


def brute_fit(u, v, k, max_iter=300, tol=1e-4):
    ix = np.minimum(np.floor(64 * u), 63)
    iy = np.minimum(np.floor(64 * v), 63)
    cells = {}
    for a, b, cu, cv in zip(ix, iy, u, v):
        best = cells.get((a, b))
        if best is None or (cu, cv) < best:
            cells[(a, b)] = (cu, cv)
    cand = np.array(sorted(cells.values()))
    picks, best = [0], np.full(len(cand), np.inf)
    chosen = np.zeros(len(cand), bool)
    chosen[0] = True
    while len(picks) < min(k, len(cand)):
        last = cand[picks[-1]]
        best = np.minimum(best, (cand[:, 0] - last[0]) ** 2 + (cand[:, 1] - last[1]) ** 2)
        j = int(np.argmax(np.where(chosen, -np.inf, best)))
        picks.append(j)
        chosen[j] = True
    cx, cy = cand[picks, 0].copy(), cand[picks, 1].copy()
    fu = [int(t) for t in np.floor(u * SCALE)]
    fv = [int(t) for t in np.floor(v * SCALE)]
    rounds, converged = 0, False
    for rounds in range(1, max_iter + 1):
        j, _ = nearest(u, v, cx, cy)
        nx, ny = cx.copy(), cy.copy()
        for c in range(len(cx)):
            idx = np.nonzero(j == c)[0]
            if len(idx):
                nx[c] = float(sum(fu[i] for i in idx)) / len(idx) / SCALE
                ny[c] = float(sum(fv[i] for i in idx)) / len(idx) / SCALE
        moved = np.sqrt((nx - cx) ** 2 + (ny - cy) ** 2).max()
        cx, cy = nx, ny
        if moved <= tol:
            converged = True
            break
    j, _ = nearest(u, v, cx, cy)
    sizes = np.bincount(j, minlength=len(cx))
    return cx, cy, sizes, rounds, converged


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_reproducible_fit_matches_numpy(spark, data_dir):
    points = L.clean_points(spark.read.parquet(os.path.join(data_dir, "point_lines.parquet")))
    bounds, scaled = detector.prepare(points, "file_id")
    got = detector.fit_reproducible(scaled.select("file_id", "u", "v"), bounds, "file_id")
    got = got.toPandas()
    pts = points.toPandas()
    rows = []
    for fid, grp in pts.groupby("file_id"):
        u, v = scale(grp["x"].to_numpy()), scale(grp["y"].to_numpy())
        cx, cy, sizes, rounds, conv = brute_fit(u, v, k_rule(len(grp)))
        for c in range(len(cx)):
            rows.append((fid, c, cx[c], cy[c], sizes[c], rounds, conv))
    expected = pd.DataFrame(rows, columns=["file_id", "cluster_id", "cx", "cy", "n_points",
                                           "iterations", "converged"])
    got = got[expected.columns]
    assert_same_rows(got, expected, ["file_id", "cluster_id"], rel=1e-12)


def test_model_scores_match_numpy(spark, data_dir):
    got = model_jobs.score_file_with_model(spark, data_dir).toPandas()
    pts = line_jobs.clean_points(spark, data_dir).toPandas()
    models = pd.read_parquet(os.path.join(data_dir, "models.parquet"))
    centres = pd.read_parquet(os.path.join(data_dir, "model_centres.parquet")).drop_duplicates(
        ["model_id", "cluster_id"]).sort_values(["model_id", "cluster_id"])
    out = []
    for m in models.itertuples():
        own = pts[pts["file_id"] == m.file_id].copy()
        cen = centres[centres["model_id"] == m.model_id]
        if len(own) == 0 or len(cen) == 0:
            continue
        sx, sy = m.x_hi - m.x_lo, m.y_hi - m.y_lo
        own["u"] = 0.5 if sx == 0 else (own["x"] - m.x_lo) / sx
        own["v"] = 0.5 if sy == 0 else (own["y"] - m.y_lo) / sy
        j, d = nearest(own["u"].to_numpy(), own["v"].to_numpy(), cen["cx"].to_numpy(),
                       cen["cy"].to_numpy())
        own["cluster_id"] = cen["cluster_id"].to_numpy()[j]
        own["sq_dist"] = d
        stats = own.groupby("cluster_id").agg(n_points=("sq_dist", "size"),
                                             mean_sq_dist=("sq_dist", "mean"))
        order = stats.reset_index().sort_values(["n_points", "cluster_id"],
                                                ascending=[False, True]).reset_index(drop=True)
        small = set()
        sizes = order["n_points"].to_numpy()
        for r in range(len(order) - 1):
            if sizes[r] >= m.gap_ratio * sizes[r + 1]:
                small = set(order["cluster_id"].iloc[r + 1:])
                break
        own = own.join(stats, on="cluster_id")
        ratio = own["sq_dist"] / own["mean_sq_dist"].where(own["mean_sq_dist"] != 0)
        own["dist_ratio"] = ratio
        own["is_small_cluster"] = own["cluster_id"].isin(small)
        own["is_distant"] = (ratio >= m.distance_ratio).fillna(False).astype(bool)
        own["is_outlier"] = own["is_small_cluster"] | own["is_distant"]
        own["model_id"] = m.model_id
        out.append(own)
    expected = pd.concat(out)[list(got.columns)]
    expected["cluster_id"] = expected["cluster_id"].astype("int32")
    assert_same_rows(got, expected, ["model_id", "line_no"], rel=1e-9)


def test_boxes_leave_out_no_nearest_centre():
    rng = np.random.default_rng(3)
    centres = np.round(rng.random((300, 2)), 2)  # rounded, so that many points lie between two
    points = np.concatenate([np.round(rng.random((3000, 2)), 3), centres, [[1e200, 0], [-5, 1e6]]])
    for order in (slice(None), np.lexsort(points.T)):
        u, v = points[order].T
        with np.errstate(over="ignore"):
            index, sq_dist = kmeans.nearest_centres(u, v, *centres.T)
            expected = nearest(u, v, *centres.T)
        assert (index == expected[0]).all()
        assert (sq_dist == expected[1]).all()


@pytest.mark.parametrize("crowd", [0, 3000])
def test_points_of_many_groups_are_searched_together(crowd):
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 40, 500)
    centres = pd.DataFrame({
        "g": np.repeat(np.arange(500) * 3, sizes), "cluster_id": np.concatenate([np.arange(n) for n in sizes]),
        "cx": np.round(rng.random(sizes.sum()), 1), "cy": np.round(rng.random(sizes.sum()), 1)})
    groups = np.append(rng.integers(-2, 1510, 2000), np.full(crowd, 30))  # most numbers have no centres
    u, v = np.round(rng.random((2, len(groups))), 1)
    ids, sq_dist = kmeans.CentreTable(centres.sample(frac=1, random_state=1), "g").nearest(groups, u, v)
    own = dict(list(centres.groupby("g")))
    for i, group in enumerate(groups):
        if group in own:
            j, d = nearest(u[i:i + 1], v[i:i + 1], *own[group][["cx", "cy"]].to_numpy().T)
            assert (ids[i], sq_dist[i]) == (j[0], d[0])
        else:
            assert ids[i] == -1


def test_points_are_assigned_once_for_both_checks(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        seen.add(1)
        return value

    assigned = spark.range(100).select(
        F.lit(1).alias("g"), (F.col("id") % 3).cast("int").alias("cluster_id"),
        counted(F.col("id").cast("double")).alias("sq_dist"))
    assert checks.score(assigned, "g").count() == 100
    assert seen.value == 100


def random_groups(spark, rng):
    """Points and starting centres of twelve groups of different sizes."""
    points = [(g, *map(float, rng.random(2))) for g in range(12) for _ in range(20 * g + 5)]
    centres = [(g, c, *map(float, rng.random(2))) for g in range(12) for c in range(g + 1)]
    return (spark.createDataFrame(points, "file_id long, u double, v double"),
            spark.createDataFrame(centres, "file_id long, cluster_id int, cx double, cy double"))


def test_training_in_shared_rounds_changes_nothing(spark):
    """Groups trained within a task, and split over many rows in one or several batches."""
    points, seeds = random_groups(spark, np.random.default_rng(4))
    whole = kmeans.lloyd(points, seeds).toPandas()
    assert len(whole) == seeds.count() and whole["converged"].all()
    for batch_centres in (10, 1000):
        split = kmeans.lloyd(points.repartition(5), seeds, batch_centres=batch_centres, task_points=60)
        assert_same_rows(split.toPandas(), whole, ["file_id", "cluster_id"], rel=0)


def test_sums_stay_exact_far_from_the_unit_square():
    rng = np.random.default_rng(8)
    u, v = rng.normal(size=(2, 500)) * 10.0 ** rng.integers(-3, 9, 500)
    sums = kmeans.Boxes(u, v).cluster_sums(np.zeros(1), np.zeros(1))
    (x,), (y,) = kmeans.moved_centres(sums, np.zeros(1), np.zeros(1))
    for mean, values in ((x, u), (y, v)):
        assert mean == float(sum(int(np.floor(c * SCALE)) for c in values)) / 500 / SCALE


def test_all_assignments_agree(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "TASK_POINTS", 50)
    points, centres = random_groups(spark, np.random.default_rng(5))
    results = [kmeans.assign(points.repartition(4), centres.where("file_id <> 3"), "file_id", how).toPandas()
               for how in ("broadcast", "join", "group")]
    assert len(results[0]) == points.where("file_id <> 3").count()
    for other in results[1:]:
        assert_same_rows(results[0], other, ["file_id", "u", "v"], rel=0)


def test_groups_with_many_centres_are_searched_on_their_own(monkeypatch):
    rng = np.random.default_rng(5)
    centres = pd.DataFrame({"file_id": np.repeat([3, 8], [200, 2]), "cluster_id": [*range(200), 0, 1],
                            "cx": rng.random(202), "cy": rng.random(202)})
    keys, u, v = rng.permutation(np.repeat([3, 8], 20)), rng.random(40), rng.random(40)
    mixed, search = [], kmeans.CentreTable._nearest_each
    monkeypatch.setattr(kmeans.CentreTable, "_nearest_each",
                        lambda self, group, *at: mixed.extend(self.keys[group]) or search(self, group, *at))
    ids, sq_dist = kmeans.CentreTable(centres, "file_id").nearest(keys, u, v)
    assert mixed == [8] * 20
    for key, x, y, found, d in zip(keys, u, v, ids, sq_dist):
        own = centres[centres["file_id"] == key]
        far = (x - own["cx"].to_numpy()) ** 2 + (y - own["cy"].to_numpy()) ** 2
        assert (found, d) == (far.argmin(), far.min())


def test_centres_reach_the_driver_as_arrow(spark, monkeypatch):
    points, seeds = random_groups(spark, np.random.default_rng(8))

    def as_rows(frame):
        raise AssertionError("rows take many times the memory")

    monkeypatch.setattr(type(points), "toPandas", as_rows)
    centres = kmeans.lloyd(points, seeds, "file_id", task_points=50)
    assigned = kmeans.assign(points, centres, "file_id", "broadcast")
    assert assigned.count() == points.count()


def test_no_points_and_no_centres(spark):
    points, centres = random_groups(spark, np.random.default_rng(6))
    assert kmeans.lloyd(points, centres.limit(0)).count() == 0
    rows = kmeans.lloyd(points.limit(0), centres).toPandas()
    assert len(rows) == centres.count() and (rows["n_points"] == 0).all()
