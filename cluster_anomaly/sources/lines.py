"""Raw point lines: current versions, CSV fields, layouts and clean points.

A line of a file can be delivered several times; its current version is the
delivery with the greatest ``loaded_at`` (deliveries equal in file, line and
``loaded_at`` are copies). Deliveries are dealt to tasks by file and block of
lines: a usual file stays together, which later steps per file and model gain
from, and a large one is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T

LINE_KEY = ["file_id", "line_no"]

# Neighbouring lines of a file that are dealt to the same task, as a power of 2.
BLOCK_BITS = 14

REASON_CODES = [T.REASON_OK, T.REASON_EMPTY, T.REASON_MISSING, T.REASON_NOT_A_NUMBER, T.REASON_NOT_FINITE]


def _split(df: DataFrame, line: str) -> DataFrame:
    """Add ``_fields`` (the split line) and ``n_fields``, computed once per row."""
    staged = df.select("*", T.split_fields(line).alias("_fields"))
    return staged.select("*", T.n_fields(line, F.col("_fields")).alias("n_fields"))


def with_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``n_fields`` and the first three fields ``f1``..``f3``."""
    staged = _split(df, line)
    return staged.select(
        *df.columns, "n_fields",
        *[T.field(F.col("_fields"), F.col("n_fields"), i).alias(f"f{i}") for i in (1, 2, 3)],
    )


def with_layout(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``n_fields``, ``layout``, ``x_text`` and ``y_text`` for each line."""
    staged = _split(df, line)
    staged = staged.select(
        *df.columns, "n_fields",
        T.field(F.col("_fields"), F.col("n_fields"), 1).alias("_f1"),
        T.field(F.col("_fields"), F.col("n_fields"), 2).alias("_f2"),
    )
    staged = staged.withColumn(
        "_packed", (F.col("n_fields") == 1) & (F.instr(F.col("_f1"), ",") > 0)
    )
    layout, x_text, y_text = T.layout_from_fields(
        F.col("n_fields"), F.col("_f1"), F.col("_f2"), F.col("_packed")
    )
    return staged.select(*df.columns, "n_fields", layout.alias("layout"),
                         x_text.alias("x_text"), y_text.alias("y_text"))


def with_point(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``n_fields``, ``layout``, ``reason`` ('ok' when the line has a
    point), ``x`` and ``y``.

    Usual lines are cut at their comma; only the others are read field by field."""
    staged = df.select("*", F.col(line).rlike(T.USUAL_LINE).alias("_usual"))
    staged = staged.select("*", F.when(~F.col("_usual"), F.col(line)).alias("_rest"))
    parsed = with_layout(staged, "_rest").select(
        *df.columns, "_usual", "n_fields", "layout", "x_text", "y_text",
        T.strip_control("x_text").alias("_xt"), T.strip_control("y_text").alias("_yt"),
    )
    bare = F.replace(F.col(line), F.lit('"'), F.lit(""))
    parsed = parsed.select(
        *df.columns, "_usual", "n_fields", "layout",
        T.reason_from_trimmed(F.col(line), F.col("x_text"), F.col("y_text"),
                              F.col("_xt"), F.col("_yt")).alias("reason"),
        F.when(F.col("_usual"), F.substring_index(bare, ",", 1)).otherwise(F.col("_xt")).try_cast("double").alias("_xv"),
        F.when(F.col("_usual"), F.substring_index(bare, ",", -1)).otherwise(F.col("_yt")).try_cast("double").alias("_yv"),
    )
    usual, quoted = F.col("_usual"), F.col(line).startswith('"')
    ok = usual | (F.col("reason") == T.REASON_OK)
    return parsed.select(
        *df.columns,
        F.when(usual, F.when(quoted, 1).otherwise(2)).otherwise(F.col("n_fields")).alias("n_fields"),
        F.when(usual, F.when(quoted, "packed").otherwise("plain")).otherwise(F.col("layout")).alias("layout"),
        F.when(usual, T.REASON_OK).otherwise(F.col("reason")).alias("reason"),
        F.when(ok, F.col("_xv")).alias("x"), F.when(ok, F.col("_yv")).alias("y"),
    )


def latest_by_line(df: DataFrame, value_cols: list[str], order_col: str = "loaded_at") -> DataFrame:
    """Keep, per ``(file_id, line_no)``, the values of the greatest ``order_col``.

    Uses ``max_by`` per column so that fixed-width values aggregate in a hash
    aggregate.
    """
    aggs = [F.max(order_col).alias(order_col)]
    aggs += [F.max_by(c, order_col).alias(c) for c in value_cols]
    return dealt_by_block(df).groupBy(*LINE_KEY, "_block").agg(*aggs).drop("_block")


def dealt_by_block(df: DataFrame) -> DataFrame:
    """Deal rows to tasks by file and block of lines, which is added as ``_block``."""
    return df.withColumn("_block", F.shiftright("line_no", BLOCK_BITS)).repartition("file_id", "_block")


CURRENT_SCHEMA = ("file_id bigint, line_no bigint, loaded_at timestamp_ntz, observed_at timestamp_ntz, "
                  "line string, n_deliveries bigint, versions array<timestamp_ntz>, "
                  "first_loaded_at timestamp_ntz")


def merge_deliveries(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Current lines (``CURRENT_SCHEMA``) after more deliveries, in whatever order these come."""
    per_version = deliveries.groupBy(*LINE_KEY, "loaded_at").agg(
        F.any_value("observed_at").alias("observed_at"), F.any_value("line").alias("line"),
        F.count(F.lit(1)).alias("n_deliveries")).withColumns({
            "versions": F.array("loaded_at"), "first_loaded_at": F.col("loaded_at")})
    return current.unionByName(per_version).groupBy(*LINE_KEY).agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by("observed_at", "loaded_at").alias("observed_at"),
        F.max_by("line", "loaded_at").alias("line"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )


def current_line_text(point_lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, loaded_at, observed_at, line)`` of current versions."""
    return latest_by_line(
        point_lines.select(*LINE_KEY, "loaded_at", "observed_at", "line"),
        ["observed_at", "line"],
    )


def _reason_code() -> F.Column:
    code = F.lit(None).cast("int")
    for i, reason in enumerate(REASON_CODES):
        code = F.when(F.col("reason") == reason, F.lit(i)).otherwise(code)
    return code


def _reason_name(code: str = "reason_code") -> F.Column:
    return F.element_at(F.array(*[F.lit(r) for r in REASON_CODES]), F.col(code) + 1)


def current_parsed(point_lines: DataFrame, with_line: bool = False) -> DataFrame:
    """Current version of every line, parsed.

    Columns: file_id, line_no, loaded_at, observed_at, layout_code, reason,
    x, y (and ``line`` when ``with_line``). Each delivery is parsed first,
    so that the reduction to the current version carries fixed-width values
    (plus the text when asked for). Filters on ``reason`` stay above the
    reduction and never inline the parsing expressions.
    """
    parsed = with_point(point_lines.select(*LINE_KEY, "loaded_at", "observed_at", "line"))
    text = ["line"] if with_line else []
    parsed = parsed.select(
        *LINE_KEY, "loaded_at", "observed_at",
        F.when(F.col("n_fields") >= 2, F.lit(1)).when(F.col("layout") == "packed", F.lit(2))
        .otherwise(F.lit(0)).alias("layout_code"),
        _reason_code().alias("reason_code"),
        "x", "y", *text,
    )
    latest = latest_by_line(parsed, ["observed_at", "layout_code", "reason_code", "x", "y",
                                     *text])
    return latest.select(
        *LINE_KEY, "loaded_at", "observed_at", "layout_code",
        _reason_name().alias("reason"), "x", "y", *text,
    )


def clean_points(point_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean numeric points: current version only, both coordinates finite.

    Returns ``file_id, line_no, x, y`` plus any of ``loaded_at`` and
    ``observed_at`` named in ``keep``.
    """
    # Lines without a point have no x, so the reason need not be found and carried along.
    return current_parsed(point_lines).where("x is not null").select(*LINE_KEY, "x", "y", *keep)


def quarantine_lines(point_lines: DataFrame) -> DataFrame:
    """Current lines without a point, with the first reason they fail."""
    current = current_parsed(point_lines, with_line=True)
    return current.where(F.col("reason") != T.REASON_OK).select(
        *LINE_KEY, "loaded_at", "reason", "line"
    )
