"""Approximate nearest neighbours by stable projections and kd-trees.

Vectors are projected to a few dimensions by a fixed Gaussian matrix, which is
2-stable: the squared projected distance of two vectors, divided by their true
squared distance, follows a chi-square law. A kd-tree over the projections gives
a query's neighbours in order of projected distance; each is verified by its true
distance, until the chi-square test says that a nearer vector would almost surely
have come up already.

The upper levels of the tree, fitted on a sample, cut the whole table into cells of
bounded size; each cell grows its own lower levels. A query first searches the cell
that it lies in. The distance of its worst neighbour there decides by the same test
which other cells may hold nearer ones, and only these are searched as well.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import discard, split_batch, written
from cluster_anomaly.session import read_table

PROJECTED = 8  # even, so that the chi-square law has a closed form
CONFIDENCE = 0.98
# The gap to a cell understates the distances to its vectors, so whole cells are left out
# at a lower confidence. It loses about 1% of the neighbours among uniformly spread vectors.
CELL_CONFIDENCE = 0.3
LEAF = 128
CELL_ROWS = 20_000
BLOCK_QUERIES = 5_000
# The upper levels are fitted on about so many vectors a cell. Where a table needs more
# cells than the most, its cells are dealt into several parts of bounded size.
SAMPLE_PER_CELL = 32
MOST_LEVELS = 13


def chi_square_quantile(p: float, freedom: int) -> float:
    """Value that a chi-square variable of an even freedom stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


def projection(size: int, seed: int = 7) -> np.ndarray:
    """The matrix that projects vectors of ``size`` numbers, the same in every task."""
    return np.random.default_rng(seed).standard_normal((size, PROJECTED))


class Cells:
    """The upper levels of a kd-tree, cut at the medians of a sample of projected vectors."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axes = np.zeros((1 << levels) - 1, dtype=np.int64)
        self.cuts = np.zeros((1 << levels) - 1)
        parts = [sample]
        for node in range(len(self.axes)):
            part = parts[node]
            if len(part):
                self.axes[node] = axis = int(np.argmax(part.std(axis=0)))
                self.cuts[node] = np.median(part[:, axis])
            above = part[:, self.axes[node]] > self.cuts[node]
            parts += [part[~above], part[above]]

    def of(self, points: np.ndarray) -> np.ndarray:
        """Number of the cell of each point."""
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - len(self.axes)


class ProjectedTree:
    """A kd-tree over projected vectors that verifies candidates in the original space."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.matrix = projection(vectors.shape[1])
        self.limit = chi_square_quantile(CONFIDENCE, PROJECTED)
        points = vectors @ self.matrix
        order = np.arange(len(ids))
        self.nodes: list[tuple] = []  # (start, end, left child or -1, right child)
        lows, highs = [], []
        pending = [(0, len(ids), None)]
        while pending:
            start, end, parent = pending.pop()
            here, at = order[start:end], len(self.nodes)
            low, high = points[here].min(axis=0), points[here].max(axis=0)
            lows.append(low)
            highs.append(high)
            self.nodes.append((start, end, -1, -1))
            if parent is not None:
                a, b, left, right = self.nodes[parent]
                self.nodes[parent] = (a, b, at, right) if left < 0 else (a, b, left, at)
            if end - start > LEAF:
                axis, middle = int(np.argmax(high - low)), (end - start) // 2
                order[start:end] = here[np.argpartition(points[here, axis], middle)]
                pending += [(start + middle, end, at), (start, start + middle, at)]
        self.lows, self.highs = np.array(lows), np.array(highs)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]

    def nearest(self, key: int, query: np.ndarray, k: int,
                bound: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, ``key`` itself excluded.
        Vectors farther than ``bound`` are of no interest."""
        aim = query @ self.matrix
        gaps = np.square(np.maximum(np.maximum(self.lows - aim, aim - self.highs), 0)).sum(axis=1)
        bound = worst = bound * bound
        ids, dist = np.empty(0, np.int64), np.empty(0)
        heap = [(gaps[0], 0)]
        while heap:
            gap, node = heapq.heappop(heap)
            if gap > self.limit * worst:  # the stopping test
                break
            start, end, left, right = self.nodes[node]
            if left >= 0:
                heapq.heappush(heap, (gaps[left], left))
                heapq.heappush(heap, (gaps[right], right))
                continue
            near = np.square(self.points[start:end] - aim).sum(axis=1) <= self.limit * worst
            near &= self.ids[start:end] != key
            found = np.flatnonzero(near) + start
            ids = np.concatenate([ids, self.ids[found]])
            dist = np.concatenate([dist, np.square(self.vectors[found] - query).sum(axis=1)])
            best = np.lexsort((ids, dist))[:k]
            ids, dist = ids[best], dist[best]
            worst = min(bound, dist[-1]) if len(dist) == k else bound
        return ids, np.sqrt(dist)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, v`` of rows whose vector is neither NULL, empty nor zero and holds
    only finite numbers, one row per id."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    return rows.where(v.isNotNull() & F.col("vec_id").isNotNull()).where(
        finite & F.exists(v, lambda x: x != 0)).dropDuplicates(["vec_id"])


def few_copies(vectors: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of each distinct vector, those with the smallest ids.

    Tasks apply the limit before they shuffle, so a very common vector is no hot spot.
    """
    rank = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    return vectors.withColumn("copy", rank).where(F.col("copy") <= most).drop("copy")


def _points(batch: pa.RecordBatch) -> np.ndarray:
    vectors = _matrix(batch["v"])
    return vectors @ projection(vectors.shape[1])


def _sample(vectors: DataFrame, share: float) -> np.ndarray:
    """Projections of about a ``share`` of all vectors, chosen by a hash of their ids."""
    def project(batches):
        for batch in batches:
            for part in split_batch(batch):
                yield pa.RecordBatch.from_arrays([pa.array(list(_points(part)), pa.list_(pa.float64()))], ["p"])

    chosen = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30))
    return _matrix(vectors.where(chosen).select("v").mapInArrow(project, "p array<double>").toArrow()["p"])


def _in_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    """``vec_id, v, cell, p`` with the projection ``p`` of each vector."""
    def place(batches):
        for batch in batches:
            for part in split_batch(batch):
                points = _points(part)
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["v"], pa.array(cells.of(points).astype(np.int32)),
                     pa.array(list(points), pa.list_(pa.float64()))], ["vec_id", "v", "cell", "p"])

    return vectors.select("vec_id", "v").mapInArrow(
        place, "vec_id long, v array<double>, cell int, p array<double>")


def _search(index: DataFrame, asked: DataFrame, parts: DataFrame, k: int, block_queries: int) -> DataFrame:
    """``query_id, vec_id, score``: for each row ``vec_id, v, cell, bound`` of ``asked``, the
    nearest vectors of each part of that cell.

    A task gets one part of a cell and a block of its queries; both have a bounded size.
    ``parts`` has one row per cell.
    """
    loads = asked.groupBy("cell").agg(F.ceil(F.count("*") / block_queries).cast("int").alias("blocks"))
    loads = F.broadcast(loads.join(F.broadcast(parts), "cell"))
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    index = index.select("vec_id", "v", "cell").join(loads, "cell").withColumn(
        "part", deal("parts", 1)).withColumn("block", every("blocks")).drop("parts", "blocks")
    asked = asked.select("vec_id", "v", "cell", "bound").join(loads, "cell").withColumn(
        "block", deal("blocks", 2)).withColumn("part", every("parts")).drop("parts", "blocks")

    def search(points: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [[], [], []]
        if points.num_rows and wanted.num_rows:
            tree = ProjectedTree(points["vec_id"].to_numpy(), _matrix(points["v"]))
            for key, query, bound in zip(wanted["vec_id"].to_pylist(), _matrix(wanted["v"]),
                                         wanted["bound"].to_pylist()):
                ids, dist = tree.nearest(key, query, k, bound)
                for column, part in zip(out, (np.full(len(ids), key), ids, dist)):
                    column.append(part)
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.table({"query_id": join(out[0], pa.int64()), "vec_id": join(out[1], pa.int64()),
                         "score": join(out[2], pa.float64())})

    keys = ["cell", "part", "block"]
    return index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")


def _other_cells(asked: DataFrame, numbers: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> DataFrame:
    """``asked`` once for each further cell that may hold a vector nearer than ``bound``."""
    limit = chi_square_quantile(CELL_CONFIDENCE, PROJECTED)

    def route(batches):
        for batch in batches:
            cells = []
            for aim, home, bound in zip(_matrix(batch["p"]), batch["cell"].to_pylist(),
                                        batch["bound"].to_pylist()):
                gaps = np.square(np.maximum(np.maximum(lows - aim, aim - highs), 0)).sum(axis=1)
                cells.append(numbers[(gaps <= limit * bound * bound) & (numbers != home)])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["v"], batch["bound"], pa.array(cells, pa.list_(pa.int32()))],
                ["vec_id", "v", "bound", "cells"])

    return asked.mapInArrow(route, "vec_id long, v array<double>, bound double, cells array<int>").select(
        "vec_id", "v", "bound", F.explode("cells").alias("cell"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", cell_rows: int = CELL_ROWS,
                       block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance of the original vectors; ties go to the
    smaller id. Repeated rows of ``vectors`` count once. Vectors and queries of another
    length than most vectors take no part. Empty tables give no rows.
    """
    index = usable(vectors, id_col, vector_col)
    usual = index.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    right_size = F.size("v") == (usual["n"] if usual else 0)
    # A query has at most k copies of one vector among its neighbours, and may be one itself.
    kept = written(few_copies(index.where(right_size), k + 1), "vectors")
    count = kept.count()
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(count, 1) / cell_rows))))
    sample = _sample(kept, min(1.0, (SAMPLE_PER_CELL << levels) / count)) if levels else np.empty((0, PROJECTED))
    cells = Cells(sample, levels)
    index = written(_in_cells(kept, cells), "cells")
    discard(kept)

    at = [F.get("p", F.lit(i)) for i in range(PROJECTED)]
    boxes = index.groupBy("cell").agg(
        F.count("*").alias("n"), F.array(*map(F.min, at)).alias("low"), F.array(*map(F.max, at)).alias("high")
    ).orderBy("cell").collect()  # one row per cell
    parts = index.sparkSession.createDataFrame(
        [(b["cell"], math.ceil(b["n"] / (2 * cell_rows))) for b in boxes], "cell int, parts int")
    numbers = np.array([b["cell"] for b in boxes], dtype=np.int32)
    lows, highs = (np.array([b[side] for b in boxes]).reshape(-1, PROJECTED) for side in ("low", "high"))

    asked = written(_in_cells(usable(queries, id_col, vector_col).where(right_size), cells), "queries")
    near = written(_search(index, asked.withColumn("bound", F.lit(float("inf"))), parts, k, block_queries), "near")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    worst = near.withColumn("rank", rank).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    bounded = asked.join(worst, "vec_id", "left").fillna(float("inf"), ["bound"])
    wider = written(_other_cells(bounded, numbers, lows, highs), "wider")
    found = near.union(_search(index, wider, parts, k, block_queries))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
