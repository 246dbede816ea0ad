"""Per-file min-max scaling of clean points to the unit square."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_small


def fit_bounds(points: DataFrame, key: str | list[str] = "file_id") -> DataFrame:
    """Point count and axis bounds per key: ``n_points, x_lo, x_hi, y_lo, y_hi``.

    A single hash aggregate with partial aggregation, so the largest file is
    reduced map-side before anything is shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("x").alias("x_lo"),
        F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"),
        F.max("y").alias("y_hi"),
    )


def scaled(value: Column, lo: Column, hi: Column) -> Column:
    """``(value - lo) / (hi - lo)``, or 0.5 on an axis whose bounds are equal."""
    return F.when(hi == lo, F.lit(0.5)).otherwise((value - lo) / (hi - lo))


def unscaled(value: Column, lo: Column, hi: Column) -> Column:
    """Map a scaled coordinate back to original units."""
    return lo + value * (hi - lo)


def with_scaled(df: DataFrame) -> DataFrame:
    """Add ``u`` and ``v`` from ``x, y`` and the bound columns already on ``df``."""
    return df.withColumns({
        "u": scaled(F.col("x"), F.col("x_lo"), F.col("x_hi")),
        "v": scaled(F.col("y"), F.col("y_lo"), F.col("y_hi")),
    })


def scale_by_file(points: DataFrame, key: str = "file_id") -> DataFrame:
    """Scale each file's points by that file's own bounds.

    Adds ``n_points, x_lo, x_hi, y_lo, y_hi, u, v``. The per-file bounds are
    broadcast when their row count is within the broadcast limit.
    """
    bounds = fit_bounds(points, key)
    return with_scaled(join_small(points, bounds, key))
