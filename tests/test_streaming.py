"""Streaming jobs end equal to the batch jobs, whatever the batching and
however often they are stopped and restarted."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cluster_anomaly.functions import text as T
from cluster_anomaly.plans import lines as line_jobs
from cluster_anomaly.plans import models as model_jobs
from cluster_anomaly.session import OUTPUT_DIR_CONF
from cluster_anomaly.sources import models as M
from cluster_anomaly.streaming import jobs

from compare import assert_same_rows

N_PARTS = 4


@pytest.fixture(scope="module")
def split_dir(sf001):
    """A copy of sf0.001 whose point_lines is four files of shuffled rows;
    only the first two are present until ``add_rest`` is called."""
    root = tempfile.mkdtemp(prefix="stream-input-")
    for name in ("models", "model_centres", "point_files"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), root)
    lines = pq.read_table(os.path.join(sf001, "point_lines.parquet")).to_pandas()
    lines = lines.sample(frac=1.0, random_state=7).reset_index(drop=True)
    parts = [lines.iloc[i::N_PARTS] for i in range(N_PARTS)]
    staged = root + "-later"
    os.makedirs(staged)
    for i, part in enumerate(parts):
        target = root if i < 2 else staged
        part.to_parquet(os.path.join(target, f"point_lines-{i}.parquet"), index=False)
    return root


def _add_rest(root):
    staged = root + "-later"
    for name in sorted(os.listdir(staged)):
        shutil.move(os.path.join(staged, name), os.path.join(root, name))


@pytest.fixture(scope="module")
def outputs(spark):
    folder = tempfile.mkdtemp(prefix="stream-output-")
    spark.conf.set(OUTPUT_DIR_CONF, folder)
    yield folder
    spark.conf.unset(OUTPUT_DIR_CONF)


@pytest.fixture(scope="module")
def streamed(spark, split_dir, outputs):
    """Run every streaming job on the first half, then resume on the rest."""
    names = ["stream_upsert_clean_points", "stream_file_bounds", "stream_score_lines"]
    for name in names:
        getattr(jobs, name)(spark, split_dir).count()
    _add_rest(split_dir)
    return {name: getattr(jobs, name)(spark, split_dir).toPandas() for name in names}


def test_upsert_equals_clean_points(spark, sf001, streamed):
    lines = spark.read.parquet(os.path.join(sf001, "point_lines.parquet"))
    current = lines.groupBy("file_id", "line_no").agg(F.max("loaded_at").alias("updated_at"))
    expected = line_jobs.clean_points(spark, sf001).join(current, ["file_id", "line_no"])
    assert_same_rows(streamed["stream_upsert_clean_points"], expected.toPandas(),
                     ["file_id", "line_no"])


def test_bounds_equal_batch_bounds(spark, sf001, streamed):
    lines = spark.read.parquet(os.path.join(sf001, "point_lines.parquet"))
    last = lines.groupBy("file_id").agg(F.max("loaded_at").alias("last_loaded_at"))
    expected = line_jobs.fit_axis_bounds(spark, sf001).withColumn("k", T.k_rule("n_points")) \
        .join(last, "file_id")
    assert_same_rows(streamed["stream_file_bounds"], expected.toPandas(), ["file_id"])


def test_scores_equal_batch_scores(spark, sf001, streamed):
    latest = M.latest_models(spark.read.parquet(os.path.join(sf001, "models")
                                                + ".parquet"))
    points = line_jobs.clean_points(spark, sf001)
    centres = spark.read.parquet(os.path.join(sf001, "model_centres.parquet"))
    expected = model_jobs.score_with_models(points, latest, centres).select(*jobs.SCORE_COLUMNS)
    got = streamed["stream_score_lines"]
    assert len(got) > 0
    assert_same_rows(got, expected.toPandas(), ["file_id", "line_no"])


def test_waiting_files_are_merged_at_once(streamed, outputs):
    # Two files waited at each of the two runs.
    for folder in os.scandir(os.path.join(outputs, "stream_file_bounds")):
        batches = [n for n in os.listdir(os.path.join(folder.path, "bounds")) if n.startswith("batch_id=")]
        assert sorted(batches) == ["batch_id=0", "batch_id=1"]


def test_window_drift_ignores_late_rows(spark, outputs):
    # Made-up rows: line 1 has a late correction that must be ignored; line
    # 2 has no measurement time; line 3 lies outside the model's bounds.
    root = tempfile.mkdtemp(prefix="stream-drift-")
    ts = pd.Timestamp
    lines = pd.DataFrame({
        "file_id": [1, 1, 1, 1],
        "line_no": [1, 1, 2, 3],
        "observed_at": [ts("2026-01-01 10:15"), ts("2026-01-01 10:15"), pd.NaT,
                        ts("2026-01-01 11:59")],
        "loaded_at": [ts("2026-01-01 10:20"), ts("2026-01-01 13:00"), ts("2026-01-01 10:00"),
                      ts("2026-01-01 12:00")],
        "line": ["1,1", "9,9", "1,1", "5,5"],
    })
    lines["observed_at"] = lines["observed_at"].astype("datetime64[us]")
    lines["loaded_at"] = lines["loaded_at"].astype("datetime64[us]")
    lines.to_parquet(os.path.join(root, "point_lines.parquet"), index=False)
    models = pd.DataFrame({"model_id": [7], "file_id": [1], "fitted_at": [ts("2026-01-01")],
                           "k": [2], "x_lo": [0.0], "x_hi": [2.0], "y_lo": [0.0], "y_hi": [2.0],
                           "gap_ratio": [5.0], "distance_ratio": [8.0]})
    models["fitted_at"] = models["fitted_at"].astype("datetime64[us]")
    models.to_parquet(os.path.join(root, "models.parquet"), index=False)
    got = {(r.window_start.hour, r.n_points, r.n_outside)
           for r in jobs.stream_window_drift(spark, root).collect()}
    assert got == {(10, 1, 0), (11, 1, 1)}
