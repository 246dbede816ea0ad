"""Rules checked against rows written by hand."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cluster_anomaly.operators import detector, kmeans
from cluster_anomaly.plans import  models
from cluster_anomaly.session import OUTPUT_DIR_CONF
from cluster_anomaly.sources import lines as L
from cluster_anomaly.streaming import jobs


@pytest.fixture
def outputs(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    yield tmp_path
    spark.conf.unset(OUTPUT_DIR_CONF)


# Deliberately odd number texts, made up for the test.
@pytest.mark.parametrize("line, reason", [
    ("1.5,2", "ok"), (" +.5e1\t,2.", "ok"), ("1.5 ,2", "not_a_number"), ("1.5,2\u0085", "not_a_number"),
    ("1 ,2", "not_a_number"), ("１,2", "not_a_number"), ("1e400,2", "not_finite"), ("1,", "missing_value"),
    ("NaN,1", "not_a_number"), ("\t", "empty"), ('"3,4"', "ok"),
])
def test_number_texts(spark, line, reason):
    row = L.with_point(spark.createDataFrame([(line,)], "line string")).first()
    assert row.reason == reason
    assert (row.x is not None and row.y is not None) == (reason == "ok")


# Deliberately odd quotes, made up for the test.
@pytest.mark.parametrize("line, fields, layout", [
    ('"a,b', ['"a,b'], "packed"), ('a,"b', ["a", '"b'], "plain"), ('1,2"', ["1", '2"'], "plain"),
    ('"a""b"', ['a""b'], "none"), ('"1,2",3', ["1,2", "3"], "plain"), ('"0.7,4"0', ['"0.7,4"0'], "packed"),
    ('""', [""], "none"), ('"', ['"'], "none"), ('"qs","s"q,', ["qs", '"s"q', ""], "plain"), ("", [], "none"),
    ('"",,x', ["", "", "x"], "plain"),
])
def test_quoted_fields(spark, line, fields, layout):
    table = spark.createDataFrame([(line,)], "line string")
    row = L.with_fields(table).first()
    assert [row.n_fields, row.f1, row.f2, row.f3] == [len(fields), *fields, *[None] * (3 - len(fields))]
    assert L.with_layout(table).first().layout == layout


def _points(spark):
    # Two dense groups, one small remote group and a far point, made up for the test.
    xy = [(i % 30 / 100, i // 30 / 100) for i in range(600)] + [(5 + i / 100, 5.0) for i in range(9)] + [(9.0, 0.0)]
    return spark.createDataFrame([(7, i + 1, x, y) for i, (x, y) in enumerate(xy)],
                                 "file_id long, line_no long, x double, y double")


def test_scores_keep_the_columns_asked_for(spark, outputs):
    points = _points(spark)
    saved = detector.model_rows(detector.train(points, "file_id", k=6), "file_id")
    whole, few = (models.score_with_models(points, *saved, c) for c in (None, ["line_no"]))
    assert not {"x", "y", "u", "v", "file_id"} & set(few.columns)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, whole.select(*few.columns).collect()))


def test_a_usual_file_stays_in_one_task_and_a_large_one_does_not(spark):
    lines = spark.range(40_000).selectExpr("id % 8 AS file_id", "id div 8 AS line_no").union(
        spark.range(20 << L.BLOCK_BITS).selectExpr("9L", "id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = L.dealt_by_block(lines).select("file_id", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = [sum(r.file_id == f for r in dealt) for f in range(10) if f != 8]
    assert tasks[:8] == [1] * 8 and tasks[8] > 2


def test_cluster_sums_are_exact(spark):
    values = [-0.3, 0.7, 1e-9, -(2.0 ** 31), 2.0 ** 31 - 0.1, -1e-9]
    points = spark.createDataFrame([(1, 0, v, -v) for v in values], "g long, cluster_id int, u double, v double")
    row = kmeans.cluster_sums(points, "g").first()
    exact = [float(sum(math.floor(sign * v * 2.0 ** 30) for v in values)) for sign in (1, -1)]
    assert [row["_su"], row["_sv"]] == exact


def test_scores_follow_part_files_and_newer_models(spark, outputs):
    data = str(outputs / "data")
    _points(spark).selectExpr(
        "file_id", "line_no", "timestamp_ntz '2026-01-01' AS observed_at",
        "timestamp_ntz '2026-01-01' AS loaded_at", "concat(x, ',', y) AS line"
    ).repartition(3).write.parquet(f"{data}/point_lines.parquet")

    def save(rows):
        spark.createDataFrame(rows, "model_id long, fitted_at string").selectExpr(
            "model_id", "7L AS file_id", "CAST(fitted_at AS timestamp_ntz) AS fitted_at", "1 AS k",
            "0D AS x_lo", "1D AS x_hi", "0D AS y_lo", "1D AS y_hi", "5D AS gap_ratio", "8D AS distance_ratio"
        ).write.mode("overwrite").parquet(f"{data}/models.parquet")
        spark.createDataFrame([(m, 0, 0.5, 0.5) for m, _ in rows],
                              "model_id long, cluster_id int, cx double, cy double"
                              ).write.mode("overwrite").parquet(f"{data}/model_centres.parquet")

    scored_by = lambda: [tuple(r) for r in jobs.stream_score_lines(spark, data).groupBy(
        "model_id").count().collect()]
    save([(1, "2026-01-02")])
    assert scored_by() == [(1, 610)]
    save([(1, "2026-01-02"), (2, "2026-01-03")])
    assert scored_by() == [(2, 610)]
    save([(1, "2026-01-02"), (2, "2026-01-03"), (3, "2026-01-04")])
    assert scored_by() == [(3, 610)]
