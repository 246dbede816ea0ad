"""CSV point files: per-line layout, cleaning, and the whole command."""

import os
import tempfile

from cluster_anomaly import cli


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_command_writes_lists_and_exports(spark):
    # Made-up file: a dense block of points and one far point.
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = [f"{i % 10},{i // 10}" for i in range(200)] + ["1000,1000"]
    src = _write(folder, "one.csv", lines)
    out = os.path.join(folder, "out")
    summary = {r.check_name: (r.n_points, r.n_outliers)
               for r in cli.run(spark, src, out, k=4).collect()}
    assert summary["small_cluster"][0] == 201
    far = spark.read.parquet(os.path.join(out, "scored")).where("x = 1000").first()
    assert far.is_small_cluster
    assert os.path.isdir(os.path.join(out, "lists", "file_id=1", "check_name=small_cluster"))
    labels = {d for d in os.listdir(os.path.join(out, "labelled")) if d.startswith("label=")}
    assert {"label=inliers", "label=out"} <= labels
