"""Point lines as a stream: the current version of every line, kept up to date.

``point_lines`` deliveries arrive in any batches and any order. Each delivery is parsed on
its own, a stateless projection. Each micro-batch is then merged into a table keyed by
``(file_id, line_no)``, which keeps the version with the greatest ``loaded_at``. Its rows lie in
buckets by file, so a batch reads and rewrites only the buckets of the files it touches.

A line whose newest version has no point keeps a row without one: it is no clean point any
more, and an older version that comes later does not bring it back. The table records
the last merged batch, so a batch that is replayed after a stop is not merged again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import text as T
from ..session import input_tag, output_root
from ..sources import lines as L
from ..sources.keyed_table import KeyedTable

LINE_KEY = ["file_id", "line_no"]

# The point_lines table inside a data folder: files, or folders of part files.
LINE_TABLES = "point_lines*.parquet"

# ``line`` is kept only for lines without a point.
TABLE_SCHEMA = ("file_id bigint, line_no bigint, loaded_at timestamp_ntz, observed_at timestamp_ntz, "
                "reason string, x double, y double, line string")
LAST_BATCH = "last batch"

# New files merged at once. Most batches touch every bucket, so many small ones would rewrite the table many times.
BATCH_BYTES = 16 << 30


def read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_lines`` of ``data_dir`` as a streaming DataFrame.

    Every ``point_lines*.parquet`` in the folder is part of the table, whether it
    is one file or a folder of part files; new files are picked up by later runs.
    """
    path = os.path.join(data_dir, LINE_TABLES)
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(path))


def parsed_deliveries(lines: DataFrame) -> DataFrame:
    """Every delivery parsed on its own: reason ('ok' with a point) and x, y."""
    parsed = L.with_point(lines.select(*LINE_KEY, "loaded_at", "observed_at", "line"))
    # Only lines without a point keep their text (for the quarantine), so
    # the table stays fixed-width for the bulk of the data.
    text = F.when(F.col("reason") != T.REASON_OK, F.col("line"))
    return parsed.select(*LINE_KEY, "loaded_at", "observed_at", "reason", "x", "y",
                         text.alias("line"))


def current_versions(deliveries: DataFrame) -> DataFrame:
    """Per line, the values of its greatest ``loaded_at``."""
    latest = F.max_by(F.struct("observed_at", "reason", "x", "y", "line"), F.col("loaded_at"))
    return deliveries.groupBy(*LINE_KEY).agg(
        F.max("loaded_at").alias("loaded_at"), latest.alias("_v")
    ).select(*LINE_KEY, "loaded_at", "_v.observed_at", "_v.reason", "_v.x", "_v.y", "_v.line")


def stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder per job and input, so a restart finds its checkpoint."""
    return os.path.join(output_root(spark), job, input_tag(data_dir))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing is written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class LineStreamTable:
    """The current lines, quarantine and checkpoint of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines = KeyedTable(spark, os.path.join(root, "lines"), TABLE_SCHEMA, ["file_id"])
        self.quarantine_path = os.path.join(root, "quarantine")
        self.checkpoint_path = os.path.join(root, "checkpoint")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of parsed deliveries, and write its newest versions without a point
        to the quarantine table."""
        bad = current_versions(batch).where(F.col("reason") != T.REASON_OK)
        bad.select(*LINE_KEY, "loaded_at", "reason", "line").write.mode("overwrite").parquet(
            os.path.join(self.quarantine_path, f"batch_id={batch_id}"))
        if int(self.lines.version()["loads"].get(LAST_BATCH, -1)) < batch_id:
            self.lines.change(batch, lambda old: current_versions(old.unionByName(batch)),
                              {LAST_BATCH: str(batch_id)})

    def current(self, file_ids: DataFrame | None = None) -> DataFrame:
        """Current version of every line seen so far (optionally of some
        files): ``file_id, line_no, loaded_at, observed_at, reason, x, y``."""
        return self.lines.read(file_ids).drop("line")

    def points(self, file_ids: DataFrame | None = None) -> DataFrame:
        """Clean points of the current table: ``file_id, line_no, x, y, updated_at``."""
        return self.current(file_ids).where(F.col("reason") == T.REASON_OK).select(
            *LINE_KEY, "x", "y", F.col("loaded_at").alias("updated_at"))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)


def run_line_stream(
    spark: SparkSession,
    data_dir: str,
    root: str,
    on_batch: Callable[[LineStreamTable, DataFrame, int], None] | None = None,
    deliveries: Callable[[DataFrame], DataFrame] | None = None,
) -> LineStreamTable:
    """Read ``point_lines`` as a stream until all available rows are processed.

    ``deliveries`` may filter the parsed deliveries before they are merged
    (for example, to on-time rows). After each batch is merged,
    ``on_batch(table, batch, batch_id)`` may refresh whatever
    depends on the touched files. Progress is checkpointed under ``root``;
    calling again resumes after the last finished batch.
    """
    table = LineStreamTable(spark, root)
    parsed = parsed_deliveries(read_line_stream(spark, data_dir))
    if deliveries is not None:
        parsed = deliveries(parsed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.merge_batch(batch, batch_id)
        if on_batch is not None:
            on_batch(table, batch, batch_id)
        batch.unpersist()

    query = (parsed.writeStream.option("checkpointLocation", table.checkpoint_path)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    return table
