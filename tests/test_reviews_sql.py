"""Review jobs against DuckDB SQL that states the same rules."""

import os

import pytest

from cluster_anomaly.plans import models as model_jobs
from cluster_anomaly.plans import reviews as jobs
from cluster_anomaly.plans import reviews_sql as sql

from compare import assert_same_rows, duckdb_for

CASES = {
    "review_latest_verdicts": (jobs.review_latest_verdicts, sql.REVIEW_LATEST_VERDICTS,
                               ["file_id", "line_no"]),
    "detector_vs_reviews": (jobs.detector_vs_reviews, sql.DETECTOR_VS_REVIEWS, ["model_id"]),
    "review_queue_top_k": (model_jobs.review_queue_top_k, sql.REVIEW_QUEUE_TOP_K,
                           ["file_id", "queue_rank"]),
    "learn_thresholds_from_reviews": (jobs.learn_thresholds_from_reviews,
                                      sql.LEARN_THRESHOLDS_FROM_REVIEWS, ["source"]),
    "reviewer_agreement": (jobs.reviewer_agreement, sql.REVIEWER_AGREEMENT, ["reviewer"]),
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
