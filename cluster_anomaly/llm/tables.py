"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cluster_anomaly.session import read_table, scratch_path

ID, TEXT = "doc_id", "text"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def keyed_text(docs: DataFrame, id_col: str = ID, text_col: str = TEXT) -> DataFrame:
    """Only the key and the text, under fixed names, NULL texts as ``''``.

    Whatever other columns ``docs`` has, their names cannot clash afterwards.
    """
    return docs.select(F.col(id_col).cast("long").alias(ID),
                       F.coalesce(F.col(text_col), F.lit("")).alias(TEXT))


def row_key(id_col: str = ID, text_col: str = TEXT) -> Column:
    """A 64-bit name of a row, from its key and text. Rows equal in both share it."""
    return F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema. Batches need it, as a column without any value has no type."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_texts(df: DataFrame, schema: str,
              per_batch: Callable[[list, list[bytes]], dict[str, list]]) -> DataFrame:
    """Apply ``per_batch(ids, texts as UTF-8 bytes)`` to every Arrow batch of a
    :func:`keyed_text` table. The result holds one list per column of ``schema``."""
    columns = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_pydict(per_batch(part.column(0).to_pylist(), texts), columns)

    return df.select(ID, TEXT).mapInArrow(run, schema)


def split_batch(batch: pa.RecordBatch, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``max_bytes``, to bound what one step holds."""
    rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared checkpoint folder and
    read it back: later steps neither repeat the work nor depend on executors
    that may be lost. Shuffle files that only served the write are freed."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the folder that :func:`written` made for ``table``, which nothing reads any more."""
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def unit_hash(*cols: Column) -> Column:
    """A number in [0, 1) that depends on the values of ``cols`` alone."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30)
