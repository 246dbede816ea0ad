"""Command line: run the whole detector on CSV point files.

    python -m cluster_anomaly.cli INPUT OUTPUT [--k K] [--gap-ratio R]
        [--distance-ratio R] [--max-iter N]

INPUT is a CSV file, folder or glob of ``x,y`` (or ``"x,y"``) lines. Every
input file is cleaned, rescaled and clustered on its own. OUTPUT receives
``lists/file_id=<n>/check_name=small_cluster|distant`` folders of ``(x,y)`` lines
(``scored/`` names each number's file), the
labelled ``x,y`` exports the plotting step reads (``labelled/``), and the
scored points as Parquet (``scored/``). The counts per file and check are
printed. The session's own settings (master, checkpoint folder) are used.
"""

from __future__ import annotations

import argparse
import os
import time

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from . import DEFAULT_DISTANCE_RATIO, DEFAULT_GAP_RATIO, DEFAULT_MAX_ITER
from .operators import checks, detector
from .session import join_small, write_text_by_folder
from .sources import csv


def run(spark: SparkSession, source: str, output: str, k: int | None = None,
        gap_ratio: float = DEFAULT_GAP_RATIO, distance_ratio: float = DEFAULT_DISTANCE_RATIO,
        max_iter: int = DEFAULT_MAX_ITER):
    """Detect outliers in CSV point files and write the lists and exports.

    Returns the per-file, per-check summary DataFrame (read from the
    written scored table).
    """
    points = csv.points_from_fields(csv.read_point_csv(spark, source))
    # Number the input files (one row per file) to key the per-file runs.
    files = points.select("source_file").distinct().withColumn(
        "file_id", F.row_number().over(Window.orderBy("source_file")).cast("long"))
    points = join_small(points, files, "source_file")
    detection = detector.detect(points, "file_id", k=k, gap_ratio=gap_ratio,
                                distance_ratio=distance_ratio, max_iter=max_iter)
    scored_path = os.path.join(output, "scored")
    detection.scored.write.mode("overwrite").parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    write_text_by_folder(detector.outlier_lists(scored, "file_id"), ["file_id", "check_name"],
                         os.path.join(output, "lists"))
    labelled = scored.select(
        F.explode(F.array(
            F.when(F.col("is_outlier"), F.lit("out")).otherwise(F.lit("inliers")),
            F.concat(F.lit("c"), F.col("cluster_id").cast("string")))).alias("label"),
        "x", "y")
    csv.write_labelled_csv(labelled, os.path.join(output, "labelled"))
    detection.unpersist()
    return checks.check_summary(scored, "source_file")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--k", type=int, default=None)
    parser.add_argument("--gap-ratio", type=float, default=DEFAULT_GAP_RATIO)
    parser.add_argument("--distance-ratio", type=float, default=DEFAULT_DISTANCE_RATIO)
    parser.add_argument("--max-iter", type=int, default=DEFAULT_MAX_ITER)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cluster-anomaly").getOrCreate()
    start = time.time()
    summary = run(spark, args.input, args.output, args.k, args.gap_ratio,
                  args.distance_ratio, args.max_iter)
    for row in summary.orderBy("source_file", "check_name").toLocalIterator():
        print(f"{row.source_file} {row.check_name}: {row.n_outliers} of {row.n_points}")
    print(f"Running time: {time.time() - start:.1f} s")


if __name__ == "__main__":
    main()
