"""Whole detector runs against plain versions of the two checks and against each other."""

import glob
import os

import numpy as np
import pandas as pd
import pytest

from cluster_anomaly.functions import text as T
from cluster_anomaly.plans import  lines, models
from cluster_anomaly.session import OUTPUT_DIR_CONF

POINT = ["file_id", "line_no"]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("results")
    spark.conf.set(OUTPUT_DIR_CONF, str(folder))
    yield str(folder)
    spark.conf.unset(OUTPUT_DIR_CONF)


def plain_checks(cluster, sq_dist, gap_ratio=5.0, distance_ratio=8.0):
    """Both flags of one group's points, by the rules as they are written."""
    sizes = pd.Series(cluster).value_counts().rename_axis("c").reset_index(name="n")
    sizes = sizes.sort_values(["n", "c"], ascending=[False, True], ignore_index=True)
    gaps = [i for i in range(len(sizes) - 1) if sizes["n"][i] >= gap_ratio * sizes["n"][i + 1]]
    small = set(sizes["c"][gaps[0] + 1:]) if gaps else set()
    mean = pd.Series(sq_dist).groupby(cluster).transform("mean").to_numpy()
    return np.isin(cluster, list(small)), (sq_dist >= distance_ratio * mean) & (mean > 0)


def assert_checks(points, key):
    for _, own in points.groupby(key):
        small, distant = plain_checks(own["cluster_id"].to_numpy(), own["sq_dist"].to_numpy())
        assert (own["is_small_cluster"] == small).all() and (own["is_distant"] == distant).all()
        assert (own["is_outlier"] == (small | distant)).all()


def test_refit_from_saved_centres(spark, sf001):
    found = models.refit_from_saved_centres(spark, sf001).toPandas()
    saved = spark.read.parquet(os.path.join(sf001, "models.parquet")).toPandas().set_index("model_id")
    start = spark.read.parquet(os.path.join(sf001, "model_centres.parquet")).toPandas().drop_duplicates(["model_id", "cluster_id"])
    points = lines.clean_points(spark, sf001).toPandas()
    for model_id, own in found.sort_values("cluster_id").groupby("model_id"):
        m = saved.loc[model_id]
        mine = points[points["file_id"] == m["file_id"]]
        uv = np.stack([np.full(len(mine), 0.5) if m[f"{a}_hi"] == m[f"{a}_lo"] else
                       ((mine[a] - m[f"{a}_lo"]) / (m[f"{a}_hi"] - m[f"{a}_lo"])).to_numpy() for a in "xy"], axis=1)
        c = start[start["model_id"] == model_id].sort_values("cluster_id")[["cx", "cy"]].to_numpy()
        for step in range(6):
            d = np.square(uv[:, None] - c).sum(axis=2)
            nearest = d.argmin(axis=1) if len(uv) else np.zeros(0, int)
            if step < 5:
                c = np.array([np.floor(uv[nearest == k] * 2.0**30).mean(axis=0) / 2.0**30 if (nearest == k).any() else c[k]
                              for k in range(len(c))])
        assert np.allclose(own[["cx", "cy"]], c, atol=1e-9)
        assert own["n_points"].tolist() == np.bincount(nearest, minlength=len(c)).tolist()
        if len(uv):
            small, distant = plain_checks(nearest, d.min(axis=1), m["gap_ratio"], m["distance_ratio"])
            assert (own["n_small"].sum(), own["n_distant"].sum()) == (small.sum(), distant.sum())
