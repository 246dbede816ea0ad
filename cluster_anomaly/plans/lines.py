"""Jobs over raw point lines: versions, fields, layouts, clean points, file checks.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import scaling
from ..session import join_small, new_run_path, read_table, store_path, table_path, write_by_folder
from ..sources import lines as L
from ..sources.keyed_table import KeyedTable, merge_new_files

# Plotting box of the original scatter plot: x from 0 to 6, y from 0 to 1100.
VIEWPORT = (0.0, 6.0, 0.0, 1100.0)

# Line numbers are grouped into blocks of this many for the gap search, so
# that no window ever holds more than one block of one file.
LINE_BLOCK = 1 << 16

# A line is late when it arrives more than this many hours after measurement.
LATE_HOURS = 2


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_lines")


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each file line, with delivery and version counts.

    The lines are kept in a table keyed by file and line, into which a call merges the
    files of ``point_lines`` that it has not seen.
    """
    table = KeyedTable(spark, store_path(spark, "current_lines", data_dir), L.CURRENT_SCHEMA, L.LINE_KEY)
    current = merge_new_files(table, table_path(data_dir, "point_lines"), L.merge_deliveries)
    return current.select("file_id", "line_no", "loaded_at", "observed_at", "line", "n_deliveries",
                          F.size("versions").cast("long").alias("n_versions"), "first_loaded_at")


def split_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line split into CSV fields: count and the first three."""
    current = L.current_line_text(_lines(spark, data_dir))
    return L.with_fields(current).select("file_id", "line_no", "n_fields", "f1", "f2", "f3")


def resolve_point_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain or packed layout per current line, its two coordinate texts, and
    whether it agrees with the layout the sender claimed for the file."""
    current = L.current_line_text(_lines(spark, data_dir))
    parsed = L.with_layout(current)
    files = read_table(spark, data_dir, "point_files").select(
        "file_id", F.col("layout").alias("claimed_layout")
    )
    joined = join_small(parsed, files, "file_id", "left")
    matches = F.when(
        F.col("claimed_layout").isNotNull() & (F.col("layout") != "none"),
        F.col("layout") == F.col("claimed_layout"),
    )
    return joined.select(
        "file_id", "line_no", "layout", "x_text", "y_text", "claimed_layout",
        matches.alias("matches_claim"),
    )


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean numeric points of every file: current versions, finite numbers.

    One pass writes the points, partitioned by ``file_id`` for later pruning, and
    beside them the quarantined lines without a point, with their reasons.
    """
    current = L.current_parsed(_lines(spark, data_dir), with_line=True)
    ok = F.col("reason") == T.REASON_OK
    rows = current.select(
        F.when(ok, "points").otherwise("quarantine").alias("kind"), "file_id", "line_no", "x", "y",
        "loaded_at", "reason", F.when(~ok, F.col("line")).alias("line"))
    written = write_by_folder(rows, ["kind", "file_id"], new_run_path(spark, "clean_points"))
    return written.where("kind = 'points'").select("file_id", "line_no", "x", "y")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current lines without a point, and the first reason each fails, to a
    table of their own; return that table."""
    bad = L.quarantine_lines(_lines(spark, data_dir))
    path = new_run_path(spark, "quarantine_bad_lines")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's arrived lines with the sender's declared count and layout."""
    current = L.current_parsed(_lines(spark, data_dir))
    per_file = current.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason") == T.REASON_OK).alias("n_points"),
        F.count_if(F.col("layout_code") == 1).alias("n_plain"),
        F.count_if(F.col("layout_code") == 2).alias("n_packed"),
    )
    files = read_table(spark, data_dir, "point_files").select(
        "file_id", "declared_lines", F.col("layout").alias("claimed_layout"),
        F.lit(True).alias("_listed"),
    )
    joined = per_file.join(files, "file_id", "full_outer")
    zero = F.lit(0).cast("long")
    n_lines = F.coalesce("n_lines", zero)
    n_points = F.coalesce("n_points", zero)
    n_plain = F.coalesce("n_plain", zero)
    n_packed = F.coalesce("n_packed", zero)
    layout_ok = (
        F.when(F.col("claimed_layout").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("claimed_layout") == "plain", n_packed == 0)
        .when(F.col("claimed_layout") == "packed", n_plain == 0)
        .otherwise(F.lit(None).cast("boolean"))
    )
    return joined.select(
        "file_id",
        F.coalesce("_listed", F.lit(False)).alias("listed"),
        "declared_lines", "claimed_layout",
        n_lines.alias("n_lines"), n_points.alias("n_points"),
        (n_lines - n_points).alias("n_bad"),
        n_plain.alias("n_plain"), n_packed.alias("n_packed"),
        F.when(F.col("declared_lines").isNotNull(), n_lines == F.col("declared_lines")).alias("count_ok"),
        layout_ok.alias("layout_ok"),
    )


def fit_axis_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: clean point count and each axis's minimum and maximum."""
    return scaling.fit_bounds(L.clean_points(_lines(spark, data_dir)))


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the k-means cluster count from its clean point count."""
    bounds = scaling.fit_bounds(L.clean_points(_lines(spark, data_dir)))
    return bounds.select("file_id", "n_points", T.k_rule("n_points").alias("k"))


def distinct_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: clean points, distinct coordinate pairs and the largest repeat."""
    points = L.clean_points(_lines(spark, data_dir))
    # Grouping keys normalise -0.0 to 0.0, so equal doubles form one pair.
    pairs = points.groupBy("file_id", "x", "y").agg(F.count(F.lit(1)).alias("m"))
    return pairs.groupBy("file_id").agg(
        F.sum("m").alias("n_points"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("m").alias("max_multiplicity"),
    ).select(
        "file_id", "n_points", "n_distinct",
        (F.col("n_points") - F.col("n_distinct")).alias("n_repeated"),
        "max_multiplicity",
    )


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: a HyperLogLog estimate of distinct pairs and whether the file
    may hold fewer distinct points than the count rule's k."""
    points = L.clean_points(_lines(spark, data_dir))
    pair = F.struct(T.normalized_zero("x").alias("x"), T.normalized_zero("y").alias("y"))
    per_file = points.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct(pair, 0.01).alias("_est"),
    )
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("n_points")).cast("double")
    return per_file.select(
        "file_id", "n_points", T.k_rule("n_points").alias("k_rule"),
        est.alias("n_distinct_est"),
    ).withColumn("too_few", F.col("n_distinct_est") < F.col("k_rule"))


def scale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point rescaled to the unit square by its file's own bounds."""
    points = L.clean_points(_lines(spark, data_dir))
    scaled = scaling.scale_by_file(points)
    return scaled.select(
        "file_id", "line_no", "x", "y", "u", "v", F.array("u", "v").alias("features")
    )


def viewport_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points inside the original plot's box, edges included."""
    x0, x1, y0, y1 = VIEWPORT
    points = L.clean_points(_lines(spark, data_dir))
    return points.where(F.col("x").between(x0, x1) & F.col("y").between(y0, y1))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and day of arrival: rows, rows without a time, late rows and
    the longest delay between measurement and arrival."""
    rows = _lines(spark, data_dir)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("loaded_at"))
    late = F.col("loaded_at") > F.col("observed_at") + F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    per_day = rows.groupBy("file_id", F.to_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("observed_at").isNull()).alias("n_no_time"),
        F.count_if(late).alias("n_late"),
        F.max(delay_us).alias("_max_us"),
    )
    return per_day.select(
        "file_id", "load_day", "n_rows", "n_no_time", "n_late",
        F.expr("_max_us div 1000000").cast("long").alias("max_delay_s"),
    )


def bad_line_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending source, day and reason: current lines and files affected."""
    current = L.current_parsed(_lines(spark, data_dir))
    files = read_table(spark, data_dir, "point_files").select("file_id", "source")
    joined = join_small(current, files, "file_id", "left")
    return joined.groupBy("source", F.to_date("loaded_at").alias("load_day"), "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_id").alias("n_files"),
    )


def missing_line_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of line numbers missing from each file, up to the larger of its
    greatest line number and the declared line count."""
    present = _lines(spark, data_dir).select("file_id", "line_no").distinct()
    files = read_table(spark, data_dir, "point_files").select("file_id", "declared_lines")
    per_file = present.groupBy("file_id").agg(
        F.max("line_no").alias("max_present"),
        F.min(F.when(F.col("line_no") >= 1, F.col("line_no"))).alias("min_positive"),
    )
    per_file = per_file.join(files, "file_id", "left").select(
        "file_id", "min_positive",
        F.greatest("max_present", F.coalesce("declared_lines", "max_present")).alias("expected_max"),
    )
    positive = present.where(F.col("line_no") >= 1)
    nxt = _next_present(positive)
    inner = nxt.where(F.col("next_line") > F.col("line_no") + 1).select(
        "file_id",
        (F.col("line_no") + 1).alias("gap_start"),
        (F.col("next_line") - 1).alias("gap_end"),
    )
    # A gap before the first present number, and one after the last present
    # number up to the expected end (the whole range when nothing is present).
    leading = per_file.where(
        F.coalesce(F.col("min_positive") > 1, F.lit(True)) & (F.col("expected_max") >= 1)
    ).select(
        "file_id", F.lit(1).cast("long").alias("gap_start"),
        F.coalesce(F.col("min_positive") - 1, F.col("expected_max")).alias("gap_end"),
    )
    last_present = positive.groupBy("file_id").agg(F.max("line_no").alias("last"))
    trailing = last_present.join(per_file, "file_id").where(
        F.col("expected_max") > F.col("last")
    ).select(
        "file_id", (F.col("last") + 1).alias("gap_start"), F.col("expected_max").alias("gap_end")
    )
    gaps = inner.unionByName(leading).unionByName(trailing)
    return gaps.select(
        "file_id", "gap_start", "gap_end",
        (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing"),
    )


def _next_present(present: DataFrame) -> DataFrame:
    """For each present ``(file_id, line_no)``, the next present line number.

    A window over one whole file would put the largest file in one task, so
    the search runs within blocks of ``LINE_BLOCK`` numbers and the blocks'
    first numbers are looked up from a small per-block summary.
    """
    blocked = present.withColumn("block", F.floor(F.col("line_no") / LINE_BLOCK))
    within = Window.partitionBy("file_id", "block").orderBy("line_no")
    blocked = blocked.withColumn("next_in_block", F.lead("line_no").over(within))
    blocks = blocked.groupBy("file_id", "block").agg(F.min("line_no").alias("block_first"))
    by_block = Window.partitionBy("file_id").orderBy("block")
    blocks = blocks.select(
        "file_id", "block", F.lead("block_first").over(by_block).alias("next_block_first")
    )
    joined = blocked.join(blocks, ["file_id", "block"], "left")
    return joined.select(
        "file_id", "line_no",
        F.coalesce("next_in_block", "next_block_first").alias("next_line"),
    ).where(F.col("next_line").isNotNull())
