"""Remove long passages that repeat anywhere in a corpus, by hashes of anchored runs.

Only strings of ``LENGTH`` bytes matter, so no suffix array is built. Strings are
named in groups, and only groups that may hold repeats are named again in smaller
parts, in three rounds over ever fewer positions:

1. Every string of ``LENGTH`` bytes holds one anchor, the piece of ``GRAM`` bytes
   with the smallest hash. Consecutive strings with the same anchor form a run. A
   run is named by its anchor and by all the text it spans.
2. Runs whose anchor occurs once are unique and drop out; runs whose whole text
   occurs elsewhere are repeated. Where copies agree in part only, the run is cut
   into blocks of ``BLOCK`` strings, which are named by the text common to all of
   a block's strings and by all the text it spans.
3. Blocks that still agree in part only are cut into single strings.

Names are 64-bit hashes, taken in pairs. Counts per name are aggregated before
they are shuffled, so a passage that a third of all documents hold is no hot spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import (ID, TEXT, discard, documents, keyed_text, row_key,
                                        split_batch, written)

LENGTH = 200
GRAM = 32
BLOCK = 8
SLICE = 1 << 20  # strings hashed at a time, which bounds memory for very long texts
BASE = 0x9E3779B97F4A7C15
U = np.uint64
NAMES = "row long, at int, n int, anchor int, core long, whole long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(31))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(29))


class Hashes:
    """Hashes of any substrings of a text in constant time each."""

    limit = SLICE + 4 * LENGTH

    def __init__(self):
        up = np.full(self.limit, BASE, dtype=np.uint64)
        down = np.full(self.limit, pow(BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        self.letters = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)

    def read(self, text: np.ndarray) -> None:
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(self.letters[text] * self.up[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(U))

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes at every position."""
        count = len(self.sums) - size
        return _mix((self.sums[size:] - self.sums[:count]) * self.down[:count])


def _runs(hashes: Hashes, count: int, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, length and anchor of every run among ``count`` strings."""
    width = length - gram + 1
    # The leftmost smallest hash of every window, by minima over doubled windows.
    least = (hashes.grams(gram) & U(0xFFFFFFFF00000000)) | np.arange(count + width - 1, dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchor = np.minimum(least[:count], least[width - size:width - size + count]) & U(0xFFFFFFFF)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return first, np.diff(np.append(first, count)), anchor[first].astype(np.int64)


def _cut(at: np.ndarray, n: np.ndarray, anchor: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
    """Cut runs into blocks at distances from the anchor that are multiples of ``block``."""
    owner = np.repeat(np.arange(len(at)), n)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + at[owner]
    step = (anchor[owner] - start) // block
    first = np.flatnonzero(np.concatenate(
        [[True], (owner[1:] != owner[:-1]) | (step[1:] != step[:-1])])[:len(owner)])
    return start[first], np.diff(np.append(first, len(owner))), anchor[owner[first]], step[first]


def _name(texts: DataFrame, length: int, gram: int, block: int | None) -> DataFrame:
    """Names of all runs of ``row, text``, or of the blocks of the runs in ``parts``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            for part in split_batch(batch):
                keys = part.column(0).to_numpy()
                out = [[] for _ in range(6)]
                for k, text in enumerate(part.column(1).cast(pa.binary())):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    if len(data) < length:
                        continue
                    parts = None if block is None else np.array(
                        [[p["at"], p["n"], p["anchor"]] for p in part.column(2)[k].as_py()]).T
                    for base in range(0, len(data) - length + 1, SLICE):
                        found = _name_slice(hashes, data, base, parts, length, gram, block)
                        if found is not None:
                            for column, values in zip(out, (np.full(len(found[0]), keys[k]), *found)):
                                column.append(values)
                if out[0]:
                    columns = [np.concatenate(c) for c in out]
                    kinds = [pa.int64()] + [pa.int32()] * 3 + [pa.int64()] * 2
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c.view(np.int64) if c.dtype == U else c).cast(t)
                         for c, t in zip(columns, kinds)],
                        names=[c.split()[0] for c in NAMES.split(", ")])

    return texts.mapInArrow(rows, NAMES)


def _name_slice(hashes, data, base, parts, length, gram, block):
    """``at, n, anchor, core, whole`` of the runs or blocks that start in one slice."""
    if parts is not None:
        here = (parts[0] >= base) & (parts[0] < base + SLICE)
        if not here.any():
            return None
    part = data[base:base + SLICE + 2 * length]
    count = min(SLICE, len(data) - base - length + 1)
    if parts is None:
        hashes.read(part[:count + length - 1])
        at, n, anchor = _runs(hashes, count, length, gram)
        core = hashes.of(anchor, anchor + gram)
    else:
        hashes.read(part)
        at, n, anchor, step = _cut(parts[0][here] - base, parts[1][here], parts[2][here] - base, block)
        last = anchor - step * block  # the last string that a whole block would have
        core = hashes.of(last, last - block + 1 + length)
    whole = hashes.of(at, at + n - 1 + length) + _mix((anchor - at).astype(U))
    return at + base, n, anchor + base, core, whole


def _sort_out(named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split named parts into repeated ones, and ones to cut further.

    Of equal parts whose core also occurs in other surroundings, one is cut as well:
    the others' strings may occur in it. Counts are written before they are joined:
    small ones are then broadcast, and for larger ones adaptive execution can split
    a core that very many texts share.
    """
    cores = written(named.groupBy("core").agg(
        F.count("*").alias("uses"), (F.min("whole") == F.max("whole")).alias("pure")
    ).where("uses > 1").drop("uses"), "cores")
    met = written(named.join(cores, "core"), "met")
    discard(named)
    discard(cores)
    mixed = met.where("not pure").drop("pure")
    wholes = written(mixed.groupBy("core", "whole").agg(
        F.count("*").alias("uses"), F.min(F.struct("row", "at")).alias("chosen")), "wholes")
    told = mixed.join(wholes, ["core", "whole"]).select(
        "row", "at", "n", "anchor", (F.col("uses") > 1).alias("repeated"),
        ((F.col("uses") == 1) | (F.struct("row", "at") == F.col("chosen"))).alias("open"))
    told = written(met.where("pure").select(
        "row", "at", "n", "anchor", F.lit(True).alias("repeated"), F.lit(False).alias("open")
    ).union(told), "told")
    discard(met)
    discard(wholes)
    return told.where("repeated").select("row", "at", "n"), told.where("open")


def _with_parts(texts: DataFrame, parts: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Texts with the array of their parts; a text has at most as many as bytes."""
    lists = parts.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("parts"))
    return texts.join(lists, "row", how)


def repeated_strings(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``row, at, n``: the ``n`` strings of ``length`` bytes from byte ``at`` of the
    text of ``row`` all start somewhere else as well. ``texts`` has ``row`` and
    ``text``; equal rows may repeat. It is read three times."""
    texts = texts.select("row", TEXT)
    found, parts = _sort_out(written(_name(texts, length, gram, None), "runs"))
    cut = _with_parts(texts, parts, "at", "n", "anchor")
    more, parts = _sort_out(written(_name(cut, length, gram, BLOCK), "blocks"))
    cut = _with_parts(texts, parts, "at", "n", "anchor")
    single = written(_name(cut, length, gram, 1), "strings")
    twice = written(single.groupBy("core", "whole").count().where("count > 1").drop("count"), "twice")
    last = written(single.join(twice, ["core", "whole"]).select("row", "at", "n"), "repeated")
    discard(single)
    discard(twice)
    return found.union(more).union(last)


def _removed(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Merged byte ranges that the repeated strings cover."""
    out: list[tuple[int, int]] = []
    for start, n in sorted((s["at"], s["n"]) for s in spans or ()):
        end = start + n - 1 + length
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _keep(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    ends = [0, *[e for _, e in removed]]
    return b"".join(text[a:b] for a, b in zip(ends, [*[s for s, _ in removed], len(text)]))


def remove_repeats(docs: DataFrame, id_col: str = ID, text_col: str = TEXT,
                   length: int = LENGTH) -> DataFrame:
    """``docs`` without the repeated passages in ``text_col``.

    All columns and rows stay, NULL texts too. Letters of which a repeat covers only
    some bytes go with it. ``docs`` is read four times, so write it first if it is
    costly to make.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.struct("*").alias("document"))
    spans = repeated_strings(keyed.select("row", F.coalesce(
        F.col("document").getField(text_col), F.lit("")).alias(TEXT)), length)
    at = docs.columns.index(text_col)

    def clean(batches):
        for batch in batches:
            for part in split_batch(batch):
                columns = part.column(0).flatten()
                texts = columns[at].cast(pa.binary()).to_pylist()
                columns[at] = pa.array(
                    [t if t is None else _keep(t, _removed(s, length)).decode("utf-8", "ignore")
                     for t, s in zip(texts, part.column(1).to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=docs_columns)

    docs_columns = docs.columns
    return _with_parts(keyed, spans, "at", "n", how="left").select(
        "document", "parts").mapInArrow(clean, docs.schema)


def summarise_repeats(docs: DataFrame, id_col: str = ID, text_col: str = TEXT,
                      length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per document.

    NULL texts count as empty; repeated rows stay repeated, and their texts are
    repeats of each other. ``docs`` is read four times.
    """
    keyed = keyed_text(docs, id_col, text_col).withColumn("row", row_key())
    texts = _with_parts(keyed, repeated_strings(keyed, length), "at", "n", how="left")

    def measure(batches):
        names = [ID, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [pa.int64()] * 4 + [pa.string()]
        for batch in batches:
            for part in split_batch(batch):
                rows = []
                for key, text, spans in zip(part.column(0).to_pylist(), part.column(1).cast(
                        pa.binary()).to_pylist(), part.column(2).to_pylist()):
                    removed = _removed(spans, length)
                    rows.append((key, len(text), sum(b - a for a, b in removed), len(removed),
                                 hashlib.sha256(_keep(text, removed)).hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return texts.select(ID, TEXT, "parts").mapInArrow(
        measure, f"{ID} long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the corpus loses when all passages of 200 repeated bytes are removed."""
    return summarise_repeats(documents(spark, data_dir))
