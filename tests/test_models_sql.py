"""Saved-model scoring jobs against DuckDB SQL that states the same rules."""

import math
import os

import numpy as np
import pytest

from cluster_anomaly.plans import models as jobs
from cluster_anomaly.plans import models_sql as sql

from compare import assert_same_rows, duckdb_for

CASES = {
    "assign_nearest_centre": (jobs.assign_nearest_centre, sql.ASSIGN_NEAREST_CENTRE,
                              ["model_id", "line_no"]),
    "cluster_sizes": (jobs.cluster_sizes, sql.CLUSTER_SIZES, ["model_id", "cluster_id"]),
    "cluster_spread": (jobs.cluster_spread, sql.CLUSTER_SPREAD, ["model_id", "cluster_id"]),
    "cluster_size_profile": (jobs.cluster_size_profile, sql.CLUSTER_SIZE_PROFILE,
                             ["model_id", "cluster_id"]),
    "first_size_gap": (jobs.first_size_gap, sql.FIRST_SIZE_GAP, ["model_id"]),
    "score_file_with_model": (jobs.score_file_with_model, sql.SCORE_FILE_WITH_MODEL,
                              ["model_id", "line_no"]),
    "small_cluster_outliers": (jobs.small_cluster_outliers, sql.SMALL_CLUSTER_OUTLIERS,
                               ["model_id", "line_no"]),
    "distance_outliers": (jobs.distance_outliers, sql.DISTANCE_OUTLIERS,
                          ["model_id", "line_no"]),
    "check_summary": (jobs.check_summary, sql.CHECK_SUMMARY, ["model_id", "check_name"]),
    "check_overlap": (jobs.check_overlap, sql.CHECK_OVERLAP, ["model_id"]),
    "model_cost": (jobs.model_cost, sql.MODEL_COST, ["model_id"]),
    "model_bounds_drift": (jobs.model_bounds_drift, sql.MODEL_BOUNDS_DRIFT, ["model_id"]),
    "centres_in_original_units": (jobs.centres_in_original_units, sql.CENTRES_IN_ORIGINAL_UNITS,
                                  ["model_id", "cluster_id"]),
    "validate_models": (jobs.validate_models, sql.VALIDATE_MODELS, ["model_id"]),
    "latest_model_per_file": (jobs.latest_model_per_file, sql.LATEST_MODEL_PER_FILE, ["file_id"]),
    "outlier_rate_by_source": (jobs.outlier_rate_by_source, sql.OUTLIER_RATE_BY_SOURCE,
                               ["source", "obs_month"]),
    "model_flag_agreement": (jobs.model_flag_agreement, sql.MODEL_FLAG_AGREEMENT, ["model_b"]),
    "threshold_sweep": (jobs.threshold_sweep, sql.THRESHOLD_SWEEP,
                        ["model_id", "check_name", "threshold"]),
    "kmeans_update_step": (jobs.kmeans_update_step, sql.KMEANS_UPDATE_STEP,
                           ["model_id", "cluster_id"]),
    "outlier_density_grid": (jobs.outlier_density_grid, sql.OUTLIER_DENSITY_GRID,
                             ["model_id", "label", "ix", "iy"]),
    "files_needing_refit": (jobs.files_needing_refit, sql.FILES_NEEDING_REFIT, ["file_id"]),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    job, query, key = CASES[name]
    got = job(spark, data_dir).toPandas()
    expected = duckdb_for(data_dir).execute(query).df()
    assert_same_rows(got, expected, key)


def test_dist_ratio_quantiles_rank_bound(spark, data_dir):
    """Each reported quantile is a ratio of the model whose rank lies within
    0.001 * n of ceil(q * n); the counts are exact."""
    got = jobs.approx_dist_ratio_quantiles(spark, data_dir).toPandas()
    scored = duckdb_for(data_dir).execute(sql.SCORE_FILE_WITH_MODEL).df()
    ratios = {m: np.sort(g["dist_ratio"].dropna().to_numpy(np.float64))
              for m, g in scored.groupby("model_id")}
    ratios = {m: r for m, r in ratios.items() if len(r)}
    assert sorted(set(got["model_id"])) == sorted(ratios)
    assert len(got) == 4 * len(ratios)
    for _, row in got.iterrows():
        r = ratios[row["model_id"]]
        n = len(r)
        assert row["n_ratios"] == n
        assert row["n_at_least_8"] == int(np.count_nonzero(r >= 8))
        near = np.nonzero(np.isclose(r, row["value"], rtol=1e-9, atol=0.0))[0]
        assert len(near), row
        target = math.ceil(row["q"] * n)
        lo, hi = near[0] + 1, near[-1] + 1
        assert lo - 0.001 * n - 1e-9 <= target <= hi + 0.001 * n + 1e-9, (row, lo, hi, target)
