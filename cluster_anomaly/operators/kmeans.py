"""K-means building blocks for many independent point sets at once.

Every function works on a *group key* (``file_id`` for a file's own fit,
``model_id`` for a saved model), so one Spark job trains or scores every
file together.

Training first packs points: a row holds up to ``TASK_POINTS`` points of one group as two
byte strings, neighbours next to each other. A group that fits one row is trained to
the end inside a task. The few groups that do not are split over many rows and train in
shared rounds, one Spark job each, in which only per-cluster sums leave the tasks. Both use
:class:`Boxes` and exact sums, so they give identical centres.

Assignment has three strategies:

* ``"broadcast"``: the centre table is small enough (checked by row count)
  to ship to every executor; a vectorised Arrow UDF searches the nearest
  centre with NumPy, among those that can be nearest to a box of points.
* ``"group"``: the centre table is too large for that. Points are shuffled by group, large
  groups in pieces, and each piece meets its group's centres in the same search.
* ``"join"``: with few centres per group, the nearest one is found with a higher-order
  ``aggregate`` expression, entirely in the JVM.

All evaluate ``(u - cx) * (u - cx) + (v - cy) * (v - cy)`` in IEEE double
arithmetic and keep the lowest ``cluster_id`` on an exact tie, so they give
identical results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_small, persist_small, scratch_path

# Fixed-point scale of centre means: coordinates are summed as
# floor(u * 2^30) so that sums do not depend on row order.
FIXED_POINT = float(1 << 30)

# Side of the seeding grid, per axis.
GRID_CELLS = 64

# Largest centre table that is collected and broadcast for assignment.
BROADCAST_MAX_CENTRES = 4_000_000

# Up to this many centres per group the JVM expression is as fast as Arrow.
SMALL_K = 2

# Bound on the rows x centres distance matrix built per chunk in the UDF.
_CHUNK_CELLS = 2_000_000

# Pairs of points and centres compared at once where a batch mixes groups; so few stay in the processor's
# cache. A group with at least GROUP_PAIRS of them is searched on its own, which costs less per pair.
_MIXED_PAIRS = 1 << 15
GROUP_PAIRS = 512

# Consecutive points that share one choice of possible centres.
BOX_POINTS = 128

# Most points of one group that a task trains on or searches at once.
TASK_POINTS = 200_000

# A 10-bit number with a 0 before each bit; two of them interleave into a place on a curve
# that keeps neighbours together.
SPREAD = np.array([int(f"{i:b}", 4) for i in range(1024)])


def sq_dist_expr(u: Column, v: Column, cx: Column, cy: Column) -> Column:
    """Squared Euclidean distance, written in the order every engine uses."""
    return (u - cx) * (u - cx) + (v - cy) * (v - cy)


# ---------------------------------------------------------------- assignment

def centre_arrays(centres: DataFrame, key: str) -> DataFrame:
    """``key, _c``: each group's centres as an array sorted by ``cluster_id``.

    A group holds at most a model's number of centres, so the array is
    bounded by the cluster cap, never by the data size.
    """
    return centres.groupBy(key).agg(
        F.array_sort(
            F.collect_list(F.struct(
                F.col("cluster_id").cast("int").alias("cluster_id"),
                F.col("cx").cast("double").alias("cx"),
                F.col("cy").cast("double").alias("cy"),
            ))
        ).alias("_c")
    )


def _assign_join(points: DataFrame, centres: DataFrame, key: str,
                 n_centres: int | None = None) -> DataFrame:
    # The arrays' size follows from the centres in them, not from the number of groups.
    n_centres = centres.count() if n_centres is None else n_centres
    joined = join_small(points, centre_arrays(centres, key), key, small_rows=n_centres)
    start = F.struct(F.lit(None).cast("int").alias("id"), F.lit(None).cast("double").alias("d"))

    def step(acc, c):
        d = sq_dist_expr(F.col("u"), F.col("v"), c["cx"], c["cy"])
        better = acc["d"].isNull() | (d < acc["d"])
        return F.when(better, F.struct(c["cluster_id"].alias("id"), d.alias("d"))).otherwise(acc)

    best = F.aggregate("_c", start, step)
    out = joined.withColumn("_best", best)
    return out.select(
        *points.columns,
        F.col("_best.id").alias("cluster_id"),
        F.col("_best.d").alias("sq_dist"),
    )


def _centre_table(centres: pd.DataFrame, key: str) -> dict:
    """A bounded centre table as ``{key: (ids, cx, cy)}`` arrays, ordered by id."""
    table = {}
    for k, grp in centres.sort_values([key, "cluster_id"], kind="mergesort").groupby(key, sort=False):
        table[int(k)] = (
            grp["cluster_id"].to_numpy(np.int32),
            grp["cx"].to_numpy(np.float64),
            grp["cy"].to_numpy(np.float64),
        )
    return table


def possible_centres(low: np.ndarray, high: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centres can be nearest to a point of each box, as a matrix of booleans.

    ``low`` and ``high`` hold two rows of box bounds, ``centres`` two rows of coordinates. A
    centre that is farther from the box than another centre is from the box's farthest
    corner is nearest to none of its points. Rounding keeps the order of these
    distances, so a search among the others gives the result of a search through all.
    """
    least, most = np.zeros((2, low.shape[1], centres.shape[1]))
    for lo, hi, at in zip(low, high, centres):
        below, above = lo[:, None] - at, at - hi[:, None]
        least += np.square(np.maximum(np.maximum(below, above), 0.0))
        most += np.square(np.minimum(below, above))
    return ~(least > most.min(axis=1, keepdims=True))  # also where a distance is not a number


def nearest_among(u: np.ndarray, v: np.ndarray, cx: np.ndarray, cy: np.ndarray,
                  near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of every point's nearest centre among those of index ``near``."""
    du = u[:, None] - cx[near]
    dv = v[:, None] - cy[near]
    d = du * du + dv * dv
    best = np.argmin(d, axis=1)
    return near[best], d[np.arange(len(d)), best]


def nearest_of_all(u: np.ndarray, v: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest centre of a few points, compared with every centre."""
    du, dv = u[:, None] - cx, v[:, None] - cy
    d = du * du + dv * dv
    best = np.argmin(np.where(np.isnan(d), np.inf, d), axis=1)
    return best, d[np.arange(len(d)), best]


def nearest_centres(u: np.ndarray, v: np.ndarray, cx: np.ndarray,
                    cy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest centre of every point."""
    points, starts = np.stack([u, v]), np.arange(0, len(u), BOX_POINTS)
    possible = possible_centres(np.minimum.reduceat(points, starts, axis=1),
                                np.maximum.reduceat(points, starts, axis=1), np.stack([cx, cy]))
    index, sq_dist = np.empty(len(u), dtype=np.int64), np.empty(len(u))
    for start, kept in zip(starts, possible):
        box = slice(start, start + BOX_POINTS)
        index[box], sq_dist[box] = nearest_among(u[box], v[box], cx, cy, np.flatnonzero(kept))
    return index, sq_dist


class CentreTable:
    """The centres of many groups in flat arrays, small enough to ship to every executor."""

    def __init__(self, centres: pd.DataFrame, key: str):
        centres = centres.sort_values([key, "cluster_id"])
        self.keys, starts = np.unique(centres[key].to_numpy(np.int64), return_index=True)
        self.starts = np.append(starts, len(centres))
        self.ids = centres["cluster_id"].to_numpy(np.int32)
        self.cx, self.cy = (centres[c].to_numpy(np.float64) for c in ("cx", "cy"))

    def nearest(self, keys: np.ndarray, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``cluster_id`` and squared distance of every point's nearest centre in its group; -1 if it has none.

        Groups with many points search in boxes of neighbours, and those with many pairs of a point and a
        centre on their own. Points of all others are compared with their centres at once, so a batch may
        mix any number of groups.
        """
        ids, sq_dist = np.full(len(keys), -1, np.int32), np.full(len(keys), np.nan)
        group = np.searchsorted(self.keys, keys)
        known = np.flatnonzero(group < len(self.keys))
        known = known[self.keys[group[known]] == keys[known]]
        known = known[np.argsort(group[known], kind="stable")]
        group = group[known]
        numbers, firsts, sizes = np.unique(group, return_index=True, return_counts=True)
        alone = sizes * (self.starts[numbers + 1] - self.starts[numbers]) >= GROUP_PAIRS
        for number, first, size in zip(numbers[alone], firsts[alone], sizes[alone]):
            rows = known[first:first + size]
            own = slice(self.starts[number], self.starts[number + 1])
            if size < 2 * BOX_POINTS and size * (own.stop - own.start) <= _CHUNK_CELLS:
                index, sq_dist[rows] = nearest_of_all(u[rows], v[rows], self.cx[own], self.cy[own])
                ids[rows] = self.ids[own][index]
                continue
            rows = rows[along_curve(u[rows], v[rows])]
            step = max(BOX_POINTS, _CHUNK_CELLS // (own.stop - own.start))
            for part in (rows[i:i + step] for i in range(0, len(rows), step)):
                index, sq_dist[part] = nearest_centres(u[part], v[part], self.cx[own], self.cy[own])
                ids[part] = self.ids[own][index]
        few = np.repeat(~alone, sizes)
        known, group = known[few], group[few]
        pairs = np.cumsum(self.starts[group + 1] - self.starts[group])
        cuts = np.searchsorted(pairs, np.arange(0, pairs[-1] if len(pairs) else 0, _MIXED_PAIRS))
        for start, end in zip(cuts, np.append(cuts[1:], len(known))):
            if start < end:
                part = known[start:end]
                index, sq_dist[part] = self._nearest_each(group[start:end], u[part], v[part])
                ids[part] = self.ids[index]
        return ids, sq_dist

    def _nearest_each(self, group: np.ndarray, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest centre of points from any groups."""
        counts = self.starts[group + 1] - self.starts[group]
        first = np.cumsum(counts) - counts
        centre = np.arange(counts.sum()) + np.repeat(self.starts[group] - first, counts)
        du, dv = np.repeat(u, counts) - self.cx[centre], np.repeat(v, counts) - self.cy[centre]
        d = du * du + dv * dv
        known = np.where(np.isnan(d), np.inf, d)
        least = np.flatnonzero(known == np.repeat(np.minimum.reduceat(known, first), counts))
        best = least[np.searchsorted(least, first)]  # the first of equally near centres
        return centre[best], d[best]


def assign_broadcast(points: DataFrame, bc: Broadcast, key: str) -> DataFrame:
    """Nearest centre from a :class:`CentreTable` shipped to every executor.

    Each task sorts its points by group, so that a batch holds few groups with many points each.
    """

    @F.pandas_udf("cluster_id int, sq_dist double")
    def nearest(keys: pd.Series, u: pd.Series, v: pd.Series) -> pd.DataFrame:
        ids, sq_dist = bc.value.nearest(*(c.to_numpy(t) for c, t in ((keys, np.int64), (u, float), (v, float))))
        return pd.DataFrame({"cluster_id": ids, "sq_dist": sq_dist})

    out = points.sortWithinPartitions(key).withColumn("_best", nearest(F.col(key).cast("long"), F.col("u"), F.col("v")))
    return out.select(
        *points.columns, F.col("_best.cluster_id").alias("cluster_id"),
        F.col("_best.sq_dist").alias("sq_dist"),
    ).where(F.col("cluster_id") >= 0)


def in_pieces(points: DataFrame, key: str, task_points: int) -> tuple[DataFrame, DataFrame]:
    """Split each group into pieces of about ``task_points``.

    Returns ``points`` with ``_piece``, and ``key, _pieces`` per group. A piece takes whole
    partitions, so a lost task that runs again deals its points as before.
    """
    pieces = points.groupBy(key).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(task_points)).cast("int").alias("_pieces"))
    pieces, n_groups = persist_small(pieces)
    dealt = join_small(points, pieces, key, small_rows=n_groups)
    return dealt.withColumn("_piece", F.pmod(F.spark_partition_id(), F.col("_pieces"))), pieces


def meet_centres(points: DataFrame, centres: DataFrame, key: str, judge, schema) -> DataFrame:
    """Apply ``judge(points, centres)`` to the points of each group, in pieces of about
    ``TASK_POINTS``, with all rows that ``centres`` has for the group.

    Both come as Arrow tables, and so does the result, in ``schema``. Neither side is ever
    broadcast or held whole, however many groups there are or points one of them has.
    """
    dealt, pieces = in_pieces(points, key, TASK_POINTS)
    copies = join_small(centres, pieces, key).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))).drop("_pieces")
    # New names for columns that both sides may have from one table.
    copies = copies.select([F.col(c).alias(c) for c in copies.columns])

    def run(piece: pa.Table, own: pa.Table) -> pa.Table:
        return judge(piece.drop_columns(["_pieces", "_piece"]), own)

    return dealt.groupBy(key, "_piece").cogroup(copies.groupBy(key, "_piece")).applyInArrow(run, schema)


def _assign_grouped(points: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """Nearest centre where points and centres of a group meet in one task."""
    schema = points.withColumns({"cluster_id": F.lit(0), "sq_dist": F.lit(0.0)}).schema

    def search(piece: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("cluster_id")
        piece = piece if own.num_rows else piece.slice(0, 0)
        index, sq_dist = np.zeros(piece.num_rows, dtype=np.int64), np.zeros(piece.num_rows)
        if piece.num_rows:
            u, v, cx, cy = (t[c].to_numpy() for t, c in ((piece, "u"), (piece, "v"), (own, "cx"), (own, "cy")))
            order = along_curve(u, v)
            index[order], sq_dist[order] = nearest_centres(u[order], v[order], cx, cy)
        ids = own["cluster_id"].to_numpy()[index].astype(np.int32)
        return piece.append_column("cluster_id", pa.array(ids)).append_column("sq_dist", pa.array(sq_dist))

    return meet_centres(points, centres.select(key, "cluster_id", "cx", "cy"), key, search, schema)


def assign(
    points: DataFrame,
    centres: DataFrame,
    key: str,
    strategy: str = "auto",
    n_centres: int | None = None,
    max_group_centres: int | None = None,
) -> DataFrame:
    """Add ``cluster_id`` and ``sq_dist`` to each point from the centres of its group.

    ``points`` needs ``key, u, v``; ``centres`` needs ``key, cluster_id, cx,
    cy``. Points whose group has no centre are dropped. With ``"auto"`` the
    centre table is counted first. With few centres per group the JVM searches; else the
    table is broadcast, or met group by group if it is too large for that.
    """
    if strategy == "auto":
        if n_centres is None or max_group_centres is None:
            sizes = centres.groupBy(key).count().agg(
                F.sum("count").alias("n"), F.max("count").alias("m")).first()
            n_centres, max_group_centres = int(sizes["n"] or 0), int(sizes["m"] or 0)
        strategy = ("join" if max_group_centres <= SMALL_K
                    else "broadcast" if n_centres <= BROADCAST_MAX_CENTRES else "group")
    if strategy == "broadcast":
        table = CentreTable(centres.select(key, "cluster_id", "cx", "cy").toArrow().to_pandas(), key)
        return assign_broadcast(points, points.sparkSession.sparkContext.broadcast(table), key)
    if strategy == "group":
        return _assign_grouped(points, centres, key)
    return _assign_join(points, centres, key, n_centres)


# -------------------------------------------------------------------- update

def _fixed_point_sum(c: Column) -> Column:
    """Exact sum of ``floor(c * 2^30)`` as a double.

    Values whose fixed-point form fits a long are summed in a high and a low part of 32 bits,
    put together as decimals: the sum is exact and does not depend on row order. Points far
    outside a model's bounds (beyond 2^32 in scaled units) are already whole
    numbers at that scale and are summed as doubles.
    """
    scaled_value = c * F.lit(FIXED_POINT)
    in_range = F.abs(scaled_value) < F.lit(float(1 << 62))
    whole = F.when(in_range, F.floor(scaled_value))
    high, low = F.sum(F.shiftright(whole, 32)), F.sum(whole.bitwiseAND(F.lit((1 << 32) - 1)))
    exact = high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(20,0)")
    extreme = F.sum(F.when(~in_range, scaled_value))
    return (F.coalesce(exact.cast("double"), F.lit(0.0))
            + F.coalesce(extreme, F.lit(0.0)))


def cluster_sums(assigned: DataFrame, key: str) -> DataFrame:
    """Per group and cluster: point count and fixed-point coordinate sums.

    Exact sums make the mean independent of row order and partitioning.
    """
    return assigned.groupBy(key, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        _fixed_point_sum(F.col("u")).alias("_su"),
        _fixed_point_sum(F.col("v")).alias("_sv"),
    )


def fixed_point_mean(total: Column, n: Column) -> Column:
    return total / n / F.lit(FIXED_POINT)


def update_centres(centres: DataFrame, sums: DataFrame, key: str) -> DataFrame:
    """One Lloyd update: each centre with points moves to their mean.

    Returns ``key, cluster_id, cx, cy, n_points, new_cx, new_cy, moved``;
    centres without points keep their place and report 0 points.
    """
    joined = centres.join(sums, [key, "cluster_id"], "left")
    n = F.coalesce(F.col("n_points"), F.lit(0).cast("long"))
    new_cx = F.when(n > 0, fixed_point_mean(F.col("_su"), n)).otherwise(F.col("cx"))
    new_cy = F.when(n > 0, fixed_point_mean(F.col("_sv"), n)).otherwise(F.col("cy"))
    extra = [c for c in centres.columns if c not in (key, "cluster_id", "cx", "cy")]
    out = joined.select(
        key, "cluster_id", "cx", "cy", *extra, n.alias("n_points"),
        new_cx.alias("new_cx"), new_cy.alias("new_cy"),
    )
    return out.withColumn(
        "moved",
        F.sqrt((F.col("new_cx") - F.col("cx")) * (F.col("new_cx") - F.col("cx"))
               + (F.col("new_cy") - F.col("cy")) * (F.col("new_cy") - F.col("cy"))),
    )


# ------------------------------------------------------------------- seeding

def grid_cell(c: Column, cells: int = GRID_CELLS) -> Column:
    return F.least(F.floor(c * cells), F.lit(cells - 1)).cast("int")


def seed_candidates(scaled: DataFrame, key: str = "file_id", cells: int = GRID_CELLS) -> DataFrame:
    """One candidate per occupied grid cell: its smallest ``(u, v)`` and point count.

    A hash aggregate on ``(key, ix, iy)``; at most ``cells^2`` rows per group
    leave it, whatever the group's size.
    """
    grouped = scaled.groupBy(key, grid_cell(F.col("u"), cells).alias("ix"),
                             grid_cell(F.col("v"), cells).alias("iy")).agg(
        F.min(F.struct("u", "v")).alias("_p"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return grouped.select(key, "ix", "iy", F.col("_p.u").alias("u"), F.col("_p.v").alias("v"),
                          "n_points")


def _farthest_first(pdf: pd.DataFrame) -> pd.DataFrame:
    """Farthest-first traversal of one group's candidates (at most cells^2 rows)."""
    key = pdf["_key"].iloc[0]
    k = int(pdf["_k"].iloc[0])
    pts = pdf.sort_values(["u", "v"], kind="mergesort")
    u = pts["u"].to_numpy(np.float64)
    v = pts["v"].to_numpy(np.float64)
    m = len(u)
    chosen = np.zeros(m, dtype=bool)
    best = np.full(m, np.inf)
    picks, dists = [0], [np.nan]
    chosen[0] = True
    n_seeds = min(k, m)
    for _ in range(1, n_seeds):
        last = picks[-1]
        du = u - u[last]
        dv = v - v[last]
        best = np.minimum(best, du * du + dv * dv)
        masked = np.where(chosen, -np.inf, best)
        j = int(np.argmax(masked))
        picks.append(j)
        dists.append(best[j])
        chosen[j] = True
    picks = np.asarray(picks[:n_seeds], dtype=np.int64)
    return pd.DataFrame({
        "_key": np.full(len(picks), key, dtype=np.int64),
        "cluster_id": np.arange(len(picks), dtype=np.int32),
        "cx": u[picks], "cy": v[picks],
        "pick_dist": np.asarray(dists[:n_seeds], dtype=np.float64),
    })


def farthest_first_seeds(candidates: DataFrame, k_per_group: DataFrame, key: str = "file_id") -> DataFrame:
    """Deterministic initial centres per group by farthest-first traversal.

    ``k_per_group`` holds ``key, k``. Each group is at most ``cells^2``
    candidates, so the per-group pandas step is bounded whatever the data
    size; groups are spread over tasks by the shuffle on ``key``.
    """
    with_k = candidates.join(k_per_group.select(key, "k"), key).select(
        F.col(key).cast("long").alias("_key"), "u", "v", F.col("k").cast("int").alias("_k"))
    seeds = with_k.groupBy("_key").applyInPandas(
        _farthest_first, "_key long, cluster_id int, cx double, cy double, pick_dist double")
    return seeds.withColumnRenamed("_key", key)


# ------------------------------------------------------------------ training

def along_curve(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """An order of the points in which neighbours stand together."""
    ix, iy = (SPREAD[np.clip(c * len(SPREAD), 0, len(SPREAD) - 1).astype(np.int64)] for c in (u, v))
    return np.argsort(2 * ix + iy, kind="stable")


class Boxes:
    """Points of one group in boxes of neighbours, with each box's exact sums.

    A box with one possible nearest centre moves as a whole; only the points of the
    others are searched. A coordinate is summed as ``floor(u * 2^30)`` in a high and a low
    part, whose sums stay exact in doubles; one beyond 2^32 is whole at that scale and
    is summed as it is.
    """

    def __init__(self, u: np.ndarray, v: np.ndarray):
        self.u, self.v = u, v
        parts = [np.ones(len(u))]
        for c in (u, v):
            value = np.floor(c * FIXED_POINT)
            far = np.abs(value) >= float(1 << 62)
            near = np.where(far, 0.0, value)
            high = np.floor(near / float(1 << 32))
            parts += [high, near - high * float(1 << 32), np.where(far, c * FIXED_POINT, 0.0)]
        self.parts = np.stack(parts)
        self.starts = np.arange(0, len(u), BOX_POINTS)
        points = np.stack([u, v])
        self.low = np.minimum.reduceat(points, self.starts, axis=1)
        self.high = np.maximum.reduceat(points, self.starts, axis=1)
        self.sums = np.add.reduceat(self.parts, self.starts, axis=1)

    def cluster_sums(self, cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
        """Per centre, in columns: point count, then high, low and far sums of ``u`` and of ``v``."""
        possible = possible_centres(self.low, self.high, np.stack([cx, cy]))
        whole = possible.sum(axis=1) == 1
        rest, found = [], []
        for number in np.flatnonzero(~whole):
            box = slice(self.starts[number], self.starts[number] + BOX_POINTS)
            found.append(nearest_among(self.u[box], self.v[box], cx, cy, np.flatnonzero(possible[number]))[0])
            rest.append(self.parts[:, box])
        owner = np.concatenate([possible[whole].argmax(axis=1), *found])
        parts = np.concatenate([self.sums[:, whole], *rest], axis=1)
        return np.stack([np.bincount(owner, p, len(cx)) if p.any() else np.zeros(len(cx)) for p in parts])


def moved_centres(sums: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each centre's new place, the mean of its points; one without points stays."""
    n = np.maximum(sums[0], 1.0)
    x, y = ((sums[k] * float(1 << 32) + sums[k + 1] + sums[k + 2]) / n / FIXED_POINT for k in (1, 4))
    return np.where(sums[0] > 0, x, cx), np.where(sums[0] > 0, y, cy)


def train_group(boxes: Boxes, cx: np.ndarray, cy: np.ndarray, max_iter: int,
                tol: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, bool]:
    """Lloyd rounds of one group: centres, their point counts, rounds and convergence."""
    rounds, converged = 0, False
    while rounds < max_iter and not converged:
        x, y = moved_centres(boxes.cluster_sums(cx, cy), cx, cy)
        converged = bool(np.sqrt((x - cx) ** 2 + (y - cy) ** 2).max() <= tol)
        cx, cy, rounds = x, y, rounds + 1
    return cx, cy, boxes.cluster_sums(cx, cy)[0], rounds, converged


def packed_points(points: DataFrame, key: str, task_points: int) -> DataFrame:
    """``key, pieces, u, v``: points packed along a curve, ``u`` and ``v`` as bytes of doubles."""
    dealt, _ = in_pieces(points.select(F.col(key).cast("long").alias(key), "u", "v"), key, task_points)

    def pack(piece: pa.Table) -> pa.Table:
        u, v = piece["u"].to_numpy(), piece["v"].to_numpy()
        order = along_curve(u, v)
        cuts = [order[i:i + task_points] for i in range(0, len(order), task_points)]
        return pa.table({key: piece[key].slice(0, len(cuts)), "pieces": piece["_pieces"].slice(0, len(cuts)),
                         "u": pa.array([u[c].tobytes() for c in cuts], pa.binary()),
                         "v": pa.array([v[c].tobytes() for c in cuts], pa.binary())})

    return dealt.groupBy(key, "_piece").applyInArrow(pack, f"{key} long, pieces int, u binary, v binary")


def lloyd(
    points: DataFrame,
    seeds: DataFrame,
    key: str = "file_id",
    max_iter: int = 300,
    tol: float = 1e-4,
    batch_centres: int = BROADCAST_MAX_CENTRES,
    task_points: int = TASK_POINTS,
) -> DataFrame:
    """Lloyd's algorithm per group from given seeds, with order-free means.

    ``points`` needs ``key, u, v``; ``seeds`` holds ``key, cluster_id, cx, cy`` and optionally a
    per-group ``max_iter`` that overrides the common cap. A group stops after its cap
    or after the first round in which no centre moved more than ``tol``.

    Returns ``key, cluster_id, cx, cy, n_points, iterations, converged``,
    where ``n_points`` comes from one more assignment to the final centres.

    Groups of more than ``task_points`` train in batches of about ``batch_centres`` centres,
    which bounds what the driver holds and ships; it gets them as Arrow, as rows take many times the memory. Their packed points are written in one
    folder per batch, so a batch reads only its own.
    """
    spark = points.sparkSession
    cap = F.col("max_iter") if "max_iter" in seeds.columns else F.lit(int(max_iter))
    start, total = persist_small(seeds.select(
        F.col(key).cast("long").alias(key), F.col("cluster_id").cast("int"), F.col("cx").cast("double"),
        F.col("cy").cast("double"), cap.cast("int").alias("max_iter")))
    batches = max(1, math.ceil(total / batch_centres))
    folder, path = scratch_path(spark, "packed"), scratch_path(spark, "centres")
    packed = packed_points(points, key, task_points).withColumn(
        "batch", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64(key), F.lit(batches))).otherwise(-1).cast("int"))
    packed.write.partitionBy("batch").parquet(folder)
    packed = spark.read.schema(packed.schema).parquet(folder)
    schema = (f"{key} long, cluster_id int, cx double, cy double, n_points long, iterations int, "
              "converged boolean")
    whole = join_small(packed.where("batch = -1").select(key, "u", "v"), start.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "cx", "cy"))).alias("seeds"),
        F.first("max_iter").alias("max_iter")), key, small_rows=total)
    whole.select(key, "u", "v", "seeds", "max_iter").mapInArrow(
        _train_rows(key, tol), schema).write.parquet(path)
    # Centres of a group without points stay where they are.
    still = F.lit(tol >= 0)
    start.join(packed.select(key).distinct(), key, "left_anti").select(
        key, "cluster_id", "cx", "cy", F.lit(0).cast("long").alias("n_points"),
        F.when(still, F.least(F.lit(1), "max_iter")).otherwise(F.col("max_iter")).alias("iterations"),
        (still & (F.col("max_iter") > 0)).alias("converged")).write.mode("append").parquet(path)
    large = packed.where("batch >= 0").select(key, "batch").distinct().persist()
    for number in sorted(r["batch"] for r in large.select("batch").distinct().collect()):
        own = start.join(large.where(F.col("batch") == number).select(key), key, "left_semi")
        fitted = _train_batch(packed.where(F.col("batch") == number).select(key, "u", "v").persist(),
                              own.toArrow().to_pandas(), key, tol)
        spark.createDataFrame(pa.Table.from_pandas(fitted, preserve_index=False), schema).write.mode("append").parquet(path)
    large.unpersist()
    start.unpersist()
    return spark.read.schema(schema).parquet(path).withColumn(key, F.col(key).cast(points.schema[key].dataType))


def _train_rows(key: str, tol: float):
    """Train every packed group of a task, from rows of ``key, u, v, seeds, max_iter``."""
    def run(batches):
        for batch in batches:
            for group, u, v, seeds, cap in zip(*batch.columns):
                ids, cx, cy = (seeds.values.field(k).to_numpy() for k in range(3))
                boxes = Boxes(*(np.frombuffer(c.as_py()) for c in (u, v)))
                cx, cy, n, rounds, converged = train_group(boxes, cx, cy, cap.as_py(), tol)
                yield pa.RecordBatch.from_pydict({
                    key: pa.array([group.as_py()] * len(ids), pa.int64()), "cluster_id": ids, "cx": cx, "cy": cy,
                    "n_points": n.astype(np.int64), "iterations": np.full(len(ids), rounds, np.int32),
                    "converged": np.full(len(ids), converged)})

    return run


def _train_batch(packed: DataFrame, state: pd.DataFrame, key: str, tol: float) -> pd.DataFrame:
    """Lloyd rounds of a batch of groups whose points are spread over many rows.

    Each round is one Spark job, and the centres move as in :func:`train_group`.
    """
    state = state.sort_values([key, "cluster_id"], ignore_index=True).assign(
        iterations=np.int32(0), converged=False)
    while True:
        active = state.index[~state["converged"] & (state["iterations"] < state["max_iter"])]
        if not len(active):
            break
        now = state.loc[active]
        cx, cy = now["cx"].to_numpy(), now["cy"].to_numpy()
        x, y = moved_centres(_sums_at(packed, now, key), cx, cy)
        moved = pd.Series(np.sqrt((x - cx) ** 2 + (y - cy) ** 2), active)
        state.loc[active, "cx"], state.loc[active, "cy"] = x, y
        state.loc[active, "iterations"] += 1
        state.loc[active, "converged"] = moved.groupby(now[key]).transform("max") <= tol
    state["n_points"] = _sums_at(packed, state, key)[0].astype(np.int64)
    packed.unpersist()
    return state[[key, "cluster_id", "cx", "cy", "n_points", "iterations", "converged"]]


def _sums_at(packed: DataFrame, centres: pd.DataFrame, key: str) -> np.ndarray:
    """:meth:`Boxes.cluster_sums` over all rows of each group, in the order of ``centres``."""
    shipped = packed.sparkSession.sparkContext.broadcast(_centre_table(centres, key))

    def partial(batches):
        found: dict = {}
        for batch in batches:
            for group, u, v in zip(*(c.to_pylist() for c in batch.columns)):
                if group in shipped.value:
                    _, cx, cy = shipped.value[group]
                    sums = Boxes(np.frombuffer(u), np.frombuffer(v)).cluster_sums(cx, cy)
                    found[group] = found.get(group, 0) + sums
        for group, sums in found.items():
            ids = shipped.value[group][0]
            exact = {f"s{k}": sums[k].astype(np.int64) for k in (0, 1, 2, 4, 5)}
            yield pa.RecordBatch.from_pydict({
                key: pa.array([group] * len(ids), pa.int64()), "cluster_id": ids,
                **{f"s{k}": exact.get(f"s{k}", sums[k]) for k in range(7)}})

    schema = f"{key} long, cluster_id int, " + ", ".join(
        f"s{k} {'double' if k in (3, 6) else 'long'}" for k in range(7))
    # The high and low sums are put together exactly, before they are rounded to a double.
    whole = [(F.sum(F.col(f"s{k}").cast("decimal(20,0)")) * F.lit(1 << 32).cast("decimal(10,0)")
              + F.sum(F.col(f"s{k + 1}").cast("decimal(20,0)"))).cast("double").alias(f"s{k + 1}") for k in (1, 4)]
    sums = packed.mapInArrow(partial, schema).groupBy(key, "cluster_id").agg(
        F.sum("s0").cast("double").alias("s0"), *whole, F.sum("s3").alias("s3"), F.sum("s6").alias("s6")).toArrow().to_pandas()
    shipped.destroy()
    sums = centres[[key, "cluster_id"]].merge(sums, on=[key, "cluster_id"], how="left").fillna(0.0)
    none = np.zeros(len(sums))
    return np.stack([none if k in (1, 4) else sums[f"s{k}"].to_numpy() for k in range(7)])


def persist_points(df: DataFrame, key: str | None = None) -> DataFrame:
    """Keep training points in memory, spilling to disk, for repeated rounds.

    With ``key``, rows are first sorted within each partition (no shuffle) by
    group and then by grid cell, from coarse to fine. Each Arrow batch of the
    assignment then holds few groups, and points in turn lie close together.
    """
    if key is not None:
        cells = [F.floor(F.col(c) * side) for side in (4, 16, GRID_CELLS) for c in ("u", "v")]
        df = df.sortWithinPartitions(key, *cells)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
