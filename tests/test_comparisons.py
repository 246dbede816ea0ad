"""Jobs that compare runs, months and uploads, against plain versions of their rules."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cluster_anomaly.functions import text as T
from cluster_anomaly.plans import models, reviews, upkeep
from cluster_anomaly.sources import lines as L
from cluster_anomaly.sources import models as M


def test_changes_since_the_model_was_saved(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "point_lines.parquet"))
    centres = spark.read.parquet(os.path.join(sf001, "model_centres.parquet"))
    latest = M.latest_models(spark.read.parquet(os.path.join(sf001, "models.parquet"))).drop("n_models")
    # Models saved half way through each file's loads, so that much has changed since.
    middle = lines.groupBy("file_id").agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.6)
                                          .alias("at"))
    latest = latest.drop("fitted_at").join(middle, "file_id").withColumn(
        "fitted_at", F.timestamp_micros("at").cast("timestamp_ntz")).drop("at").persist()
    known = lines.join(latest.select("file_id", "fitted_at"), "file_id")
    before = known.where("loaded_at <= fitted_at").drop("fitted_at")
    flags = [{(r.file_id, r.line_no) for r in models.score_with_models(L.clean_points(t), latest, centres)
              .where("is_outlier").collect()} for t in (before, lines)]
    seen = {(r.file_id, r.line_no) for r in before.select("file_id", "line_no").collect()}
    newer = {(r.file_id, r.line_no) for r in known.where("loaded_at > fitted_at").collect()}
    expected = {(*line, line in flags[1], "arrived" if line not in seen else "corrected" if line in newer else "shifted")
                for line in flags[0] ^ flags[1]}
    found = upkeep.changes_since_fit(lines, latest, centres).collect()
    assert {(r.file_id, r.line_no, r.is_outlier, r.cause) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_backtest_learns_from_earlier_months_only(spark, sf01, tmp_path):
    tested = reviews.backtest_thresholds(spark, sf01).toPandas()
    assert not tested.duplicated(["source", "test_month"]).any()
    month = sorted(tested["test_month"].unique())[-2]
    for name in os.listdir(sf01):
        if name != "point_reviews.parquet":
            os.symlink(os.path.join(sf01, name), tmp_path / name)
    # Reviews of lines whose latest usable one is older than the month.
    table = spark.read.parquet(os.path.join(sf01, "point_reviews.parquet"))
    old = reviews.R.latest_verdicts(table).where(F.col("reviewed_at") < F.lit(month)).select("file_id", "line_no")
    table.join(old, ["file_id", "line_no"], "left_semi").write.parquet(str(tmp_path / "point_reviews.parquet"))
    learned = reviews.learn_thresholds_from_reviews(spark, str(tmp_path)).toPandas()
    both = tested[tested["test_month"] == month].merge(learned, on="source", how="left", suffixes=("", "_learned"))
    assert len(both) and (both["n_train"] == both["n_labelled"].fillna(0)).all()
    for c in ("gap_ratio", "distance_ratio"):
        assert both[c].equals(both[f"{c}_learned"]) or (both[c].fillna(0) == both[f"{c}_learned"].fillna(0)).all()
    assert (both["learned_f1"].isna() == (both["n_train"] == 0)).all() and both["default_f1"].between(0, 1).all()
