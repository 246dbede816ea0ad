"""Line-level jobs against DuckDB SQL that states the same rules."""

import pytest
from pyspark.sql import functions as F
from cluster_anomaly.plans import lines as jobs
from cluster_anomaly.plans import lines_sql as sql
from cluster_anomaly.sources import lines as L

from compare import duckdb_for


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, spark):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_points_within_error(spark, data_dir):
    """The estimate stays within 5% of the exact distinct pair count, inside
    [1, n_points], and the warning can only differ from the exact rule near k."""
    got = jobs.approx_distinct_points(spark, data_dir).toPandas().set_index("file_id")
    exact = duckdb_for(data_dir).execute(sql.PARSED_CURRENT_LINES + """
        SELECT file_id, count(*) AS n_points,
               count(DISTINCT (xv + 0.0, yv + 0.0)) AS n_distinct
        FROM pts WHERE reason = 'ok' GROUP BY file_id
    """).df().set_index("file_id")
    assert sorted(got.index) == sorted(exact.index)
    for fid, row in exact.iterrows():
        g = got.loc[fid]
        assert g["n_points"] == row["n_points"]
        assert 1 <= g["n_distinct_est"] <= row["n_points"]
        assert abs(g["n_distinct_est"] - row["n_distinct"]) <= 0.05 * row["n_distinct"]
        exact_few = row["n_distinct"] < g["k_rule"]
        if g["too_few"] != exact_few:
            assert abs(row["n_distinct"] - g["k_rule"]) <= 0.05 * g["k_rule"]


def test_only_unusual_lines_are_read_field_by_field(spark, monkeypatch):
    rows = [("1.5,200", "plain", 1.5, 200.0), ('"-2,+3.25"', "packed", -2.0, 3.25), ('"1,2', "plain", None, None),
            ("1,2\n", "plain", 1.0, 2.0), ("1,2,3", "plain", 1.0, 2.0), ("1234567890123456789,2", "plain", 1234567890123456789.0, 2.0)]
    lines = spark.createDataFrame([(r[0],) for r in rows], "line string")
    found = {r["line"]: r for r in L.with_point(lines).collect()}
    for line, layout, x, y in rows[:2] + rows[3:]:
        assert (found[line]["layout"], found[line]["x"], found[line]["y"], found[line]["reason"]) == (layout, x, y, "ok")
    assert found['"1,2']["reason"] != "ok"
    # Without the reader of fields, the usual lines still give their points.
    monkeypatch.setattr(L.T, "split_fields", lambda line: F.array().cast("array<string>"))
    usual = L.with_point(lines).where("reason = 'ok'").collect()
    assert {r["line"] for r in usual} == {"1.5,200", '"-2,+3.25"'}
