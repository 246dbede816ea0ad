"""Tables with one row per key, which successive loads merge into.

Rows lie in buckets, by a hash of some key columns. A change rewrites only the buckets it
touches, in a new folder, and then adds one small version file naming the folder of every
bucket. Readers follow the newest version file, so they see a change wholly or not at
all, and a run that dies before that step leaves the table as it was.

A version also lists the loads merged so far, so a load that comes again changes nothing.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import join_small

BUCKET = "_bucket"


class KeyedTable:
    """A table below ``path``; ``schema`` is its DDL and ``bucket_by`` the columns that deal its rows.

    One writer at a time: a version that another writer added meanwhile raises an error.
    Folders that this object wrote are removed once neither the newest version nor the one
    before it names them; those of earlier runs are left to whoever looks after the storage.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket_by: list[str], buckets: int = 16):
        self.spark, self.path, self.bucket_by = spark, path, bucket_by
        self.schema = StructType.fromDDL(schema)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = lambda *names: hadoop.Path("/".join([path, *names]))
        self._files = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self._new = {"number": 0, "n_buckets": buckets, "folders": {}, "loads": {}}

    def version(self) -> dict:
        """The newest version: its number, the folder of every bucket, and the merged loads."""
        if not self._files.exists(self._path("versions")):
            return self._new
        names = [s.getPath().getName() for s in self._files.listStatus(self._path("versions"))]
        names = [n for n in names if n.endswith(".json")]
        if not names:
            return self._new
        stream = self._files.open(self._path("versions", max(names)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _switch(self, version: dict) -> None:
        """Add a version file. It gets its name only when it is complete."""
        draft = self._path("versions", f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(version).encode())
        stream.close()
        name = self._path("versions", f"{version['number']:012d}.json")
        if self._files.exists(name) or not self._files.rename(draft, name):
            raise RuntimeError(f"another writer changed {self.path}")

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(n_buckets)).cast("int")

    def _read(self, version: dict, buckets: list[str]) -> DataFrame:
        folders = [f"{self.path}/{version['folders'][b]}/{BUCKET}={b}" for b in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _touched(self, version: dict, keys: DataFrame) -> list[str]:
        bucket = self._bucket(version["n_buckets"])
        return [str(r[0]) for r in keys.select(bucket.alias(BUCKET)).distinct().collect()]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The table as of now; later changes do not show. With ``keys``, which has the columns
        that deal the rows, only rows with such values, from their buckets alone."""
        version = self.version()
        if keys is None:
            return self._read(version, sorted(version["folders"]))
        rows = self._read(version, [b for b in self._touched(version, keys) if b in version["folders"]])
        return join_small(rows, keys.select(*self.bucket_by).distinct(), self.bucket_by, "left_semi")

    def change(self, touched: DataFrame, rewrite: Callable[[DataFrame], DataFrame],
               loads: dict[str, str] | None = None, anew: bool = False) -> None:
        """Replace the rows of all buckets that hold a key of ``touched`` by ``rewrite(rows)``.

        ``touched`` has the columns that deal the rows, and ``rewrite`` may only add or change
        rows with such keys. ``loads`` are added to the merged ones. With ``anew`` the table
        starts from no rows and no loads.
        """
        version = self.version()
        base = {**version, "folders": {}, "loads": {}} if anew else version
        bucket, changed = self._bucket(version["n_buckets"]), self._touched(version, touched)
        old = self._read(base, [b for b in changed if b in base["folders"]])
        folder = f"data-{uuid.uuid4().hex[:12]}"
        rows = rewrite(old).select([F.col(f.name).cast(f.dataType) for f in self.schema]).withColumn(BUCKET, bucket)
        rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        made = {s.getPath().getName() for s in self._files.listStatus(self._path(folder))}
        kept = {b: f for b, f in base["folders"].items() if b not in changed}
        now = {**kept, **{b: folder for b in changed if f"{BUCKET}={b}" in made}}
        self._switch({**base, "number": version["number"] + 1, "loads": {**base["loads"], **(loads or {})},
                      "folders": now})
        self._made.add(folder)
        for stale in self._made - {*now.values(), *version["folders"].values()}:
            self._files.delete(self._path(stale), True)
            self._made.discard(stale)


def merge_new_files(table: KeyedTable, source: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Bring ``table`` up to date with the Parquet files below ``source`` and read it.

    Only files that no earlier call merged are read. ``merge(old, new)`` gets the touched rows
    and the new files' rows. If a merged file has changed or gone, the table starts anew.
    """
    spark, listed = table.spark, {}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
        "pathGlobFilter", "*.parquet").load(source)
    for r in files.select("path", F.unix_micros("modificationTime").alias("at"), "length").collect():
        listed[r["path"]] = f"{r['at']}-{r['length']}"
    done = table.version()["loads"]
    anew = any(listed.get(path) != stamp for path, stamp in done.items())
    new = {path: stamp for path, stamp in listed.items() if anew or path not in done}
    if new:
        rows = spark.read.option("basePath", os.path.dirname(source)).parquet(*new)
        table.change(rows, lambda old: merge(old, rows), new, anew)
    return table.read()
