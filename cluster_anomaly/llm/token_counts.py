"""Document lengths in flat token files that have no index.

A flat file is nothing but token ids, with an end-of-document id after each
document. Files are cut into blocks; every block is searched for the end id in one
vectorised comparison, and a prefix scan over the blocks' summaries of a file
carries document numbers and open documents across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import written

BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 16


def token_blocks(spark: SparkSession, path: str, width: int, block_tokens: int = BLOCK_TOKENS,
                 open_file: Callable[[str], BinaryIO] | None = None) -> DataFrame:
    """``file, block, ids`` of all files below ``path``, ids of ``width`` bytes each.

    Files are only listed at first; then every task reads the byte ranges of its own
    blocks, so files can have any size. ``open_file`` opens a listed path on a worker;
    without it, mounted storage and every store that Arrow knows are read. In a store that
    only Spark's readers reach, Spark reads each file whole, which limits files to 2 GB.
    """
    size = width * block_tokens
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    last = F.expr(f"(length - 1) div {size}").cast("int")
    block = F.explode(F.sequence(F.lit(0), last)).alias("block")
    listed = files.agg(F.sum(last + 1).alias("blocks"),
                       F.min("path").alias("path")).first()
    open_file = open_file or (_opener(listed.path) if listed.path else _open_mounted)
    if open_file is None:
        return files.select(F.col("path").alias("file"), "content", block).select(
            "file", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("ids"))

    def read(batches):
        for batch in batches:
            for file, number in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(file) as source:
                    source.seek(number * size)
                    ids = source.read(size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([number], pa.int32()), pa.array([ids], pa.binary())],
                    names=["file", "block", "ids"])

    blocks = listed.blocks or 1
    tasks = max(min(blocks, spark.sparkContext.defaultParallelism), blocks // BLOCKS_PER_TASK)
    return files.select(F.col("path").alias("file"), block).repartition(tasks).mapInArrow(
        read, "file string, block int, ids binary")


def _opener(file: str) -> Callable[[str], BinaryIO] | None:
    """How to open the files of the store of ``file``; None if only Spark can."""
    if file.startswith("file:"):
        return _open_mounted
    try:
        FileSystem.from_uri(file)
    except (ValueError, OSError, NotImplementedError):
        return None
    return _open_in_store


def _open_in_store(file: str) -> BinaryIO:
    store, path = FileSystem.from_uri(file)
    return store.open_input_file(path)


def _open_mounted(file: str) -> BinaryIO:
    return open("/" + file.removeprefix("file:").lstrip("/"), "rb")


def count_tokens(blocks: DataFrame, end_id: int, width: int,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, doc_no, first_token, n_tokens, complete`` per document.

    ``n_tokens`` includes the end id. Ids after a file's last end id form a last
    document with ``complete`` false. Blocks without ids and NULL blocks add nothing.

    The end positions of each block are written. What lies before a block follows from three
    numbers of every block of its file, so a file of any size needs no more than these in one task.
    """
    def scan(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column(2)[row].as_buffer(), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(1).slice(row, 1),
                     pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "n", "ends"])

    found = blocks.where("ids is not null").select("file", F.col("block").cast("int"), "ids").mapInArrow(
        scan, "file string, block int, n long, ends array<long>")
    base = F.col("block").cast("long") * block_tokens
    found = found.select("file", "block", (base + F.col("n")).alias("stop"),
                         F.transform("ends", lambda e: e + base).alias("ends"))
    found = written(found, "token-ends")
    last_end = F.get("ends", F.size("ends") - 1)
    numbers = found.select("file", "block", "stop", F.size("ends").alias("n"), last_end.alias("last"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    context = numbers.select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("open_from"),
        F.max("stop").over(Window.partitionBy("file")).alias("file_stop"))
    placed = found.join(context, ["file", "block"])
    is_last = F.col("stop") == F.col("file_stop")
    rest_from = F.coalesce(last_end, F.col("open_from"))
    ends = F.when(is_last & (rest_from < F.col("stop")), F.concat("ends", F.array("stop"))).otherwise(
        F.col("ends"))
    docs = placed.withColumn("n_ends", F.size("ends")).withColumn("all_ends", ends).select(
        "file", "docs_before", "n_ends", "open_from", "all_ends",
        F.posexplode("all_ends").alias("k", "stop"))
    start = F.coalesce(F.get("all_ends", F.col("k") - 1), F.col("open_from"))
    return docs.select("file", (F.col("docs_before") + F.col("k")).alias("doc_no"),
                       start.alias("first_token"), (F.col("stop") - start).alias("n_tokens"),
                       (F.col("k") < F.col("n_ends")).alias("complete"))
