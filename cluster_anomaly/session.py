"""Session-level helpers: table loading, checkpoint folder, size-checked joins."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# Sides are counted before they are broadcast; beyond this they are joined
# by a shuffle, where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session that names
    none gets a folder of its own; on a cluster executors could not share it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = os.path.join(os.getcwd(), "spark-checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a derived table to a new scratch folder and read it back, so that no later step derives it again."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persist_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache a derived table and return it with its row count."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return df, df.count()


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    small_rows: int | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a per-key summary onto a large table.

    The summary is broadcast only when its row count is known to be at most
    ``max_rows``; otherwise the join shuffles both sides and relies on
    adaptive skew-join splitting for hot keys.
    """
    if small_rows is None:
        small, small_rows = persist_small(small)
    if small_rows <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


# Session setting naming the folder where jobs that write results (models,
# outlier lists, labelled exports, request results) put them.
OUTPUT_DIR_CONF = "spark.cluster_anomaly.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for written results: the session's ``OUTPUT_DIR_CONF``, else
    an ``outputs`` folder inside the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "outputs")
    return root


def input_tag(data_dir: str) -> str:
    """A short stable name of an input folder, for the state of resumable jobs."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def dealt_by_folder(df: DataFrame, folders: list[str]) -> DataFrame:
    """Deal rows by folder to a fixed number of tasks: making thousands of folders takes one task
    long, however few rows they get."""
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *folders)


def write_by_folder(df: DataFrame, folders: list[str], path: str) -> DataFrame:
    """Write ``df`` partitioned by ``folders`` and read it back with the same types.

    A folder gets one file however many tasks made its rows.
    """
    dealt_by_folder(df, folders).write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_text_by_folder(df: DataFrame, folders: list[str], path: str) -> None:
    """Write the column ``text`` of ``df`` as lines, in few files per folder like
    :func:`write_by_folder`. What an earlier try left in ``path`` is replaced."""
    dealt_by_folder(df.select(*folders, "text"), folders).write.mode("overwrite").partitionBy(*folders).text(path)


def store_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of the tables that ``job`` keeps from run to run for one input.

    They outlive a run only where ``OUTPUT_DIR_CONF`` names a folder for results; otherwise
    each run starts from nothing in a folder of its own.
    """
    if spark.conf.get(OUTPUT_DIR_CONF, None):
        return os.path.join(output_root(spark), job, input_tag(data_dir))
    return new_run_path(spark, job)


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`output_root`."""
    return os.path.join(output_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")
