"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most three bits apart meet in a variant that is at most one
flip from one of them and two flips from the other. Every distinct fingerprint
therefore emits variants within half the radius, equal variants are shuffled
together, and the fingerprints that meet are checked by their true distance.

Two facts keep the number of variants small without losing a pair:

* Flips change parity. Of two fingerprints an odd distance apart one is even,
  and it flips one bit while the odd one flips none or two. Fingerprints an
  even distance apart both flip one bit.
* Of three differing bits two lie in the same half of the fingerprint, so the
  side that flips two bits needs only pairs within one half.

Variants that share an unchanged half travel together as one row and are spelled
out where they meet. The members of a variant are linked as a star, so a large
group of near copies never turns into all of its pairs.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.components import connected_components
from cluster_anomaly.llm.tables import ID, TEXT, documents, keyed_text, row_key, split_batch, written

SHINGLE_WORDS = 3
RADIUS = 3
HALVES = 50  # rows that one fingerprint sends on average
TASK_ROWS = 200_000  # such rows that one task compares
SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = WORD.findall(text.lower())  # bytes.lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[: len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of very long texts
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = ID, text_col: str = TEXT,
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` (the fingerprint's bits as a signed long) per document."""
    def run(batches):
        for batch in batches:
            for part in split_batch(batch):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                fps = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(fps.view(np.int64))], names=[ID, "fp"])

    return keyed_text(docs, id_col, text_col).mapInArrow(run, f"{ID} long, fp long")


def _emit_halves(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The halves of each fingerprint's variants: ``(side, half, fp)``.

    All variants that keep one half unchanged travel as one row under that half,
    so a fingerprint sends about 50 rows for its 560 variants.
    """
    one = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(32, dtype=np.uint64)])
    odd = (np.bitwise_count(fp) & 1).astype(bool)
    sides, halves, owners = [], [], []
    for side, who, masks in ((1, fp, one), (0, fp[~odd], one), (0, fp[odd], one[:1])):
        half = (who >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)
        halves.append((half[:, None] ^ masks[None, :]).ravel())
        owners.append(np.repeat(who, len(masks)))
        sides.append(np.full(len(owners[-1]), side, dtype=np.int32))
    return np.concatenate(sides), np.concatenate(halves), np.concatenate(owners)


def _meet(side: int, half: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints whose variants under these halves are equal."""
    shift, free = np.uint64(32 * side), np.uint64(32 * (1 - side))
    keep = np.uint64(0xFFFFFFFF) << free
    own = ((fp >> shift) & np.uint64(0xFFFFFFFF)) == half
    odd = (np.bitwise_count(fp) & 1).astype(bool)
    one = np.uint64(1) << (np.arange(32, dtype=np.uint64) + free)
    near_fp = fp[own] if side else fp[own & ~odd]
    moved = fp[~own]
    variants = np.concatenate([(near_fp[:, None] ^ one[None, :]).ravel(),
                               (moved & keep) | (half[~own] << shift)])
    members = np.concatenate([np.repeat(near_fp, 32), moved])
    order = np.lexsort((members, variants))
    variants, members = variants[order], members[order]
    first = np.concatenate([[True], variants[1:] != variants[:-1]])[: len(variants)]
    met, hubs = variants[first], members[first]
    hub_of = hubs[np.cumsum(first) - 1] if len(variants) else members
    a, b = [hub_of[~first]], [members[~first]]
    i, j = np.triu_indices(32, 1)
    masks = np.concatenate([np.zeros(1, np.uint64), one[i] | one[j]])
    far = fp[own & odd]
    for at in range(0, len(far) if len(met) else 0, 4096):
        part = far[at:at + 4096]
        tried = part[:, None] ^ masks[None, :]
        spot = np.minimum(np.searchsorted(met, tried), len(met) - 1)
        row, col = np.nonzero(met[spot] == tried)
        a.append(hubs[spot[row, col]])
        b.append(part[row])
    return np.concatenate(a), np.concatenate(b)


def near_fingerprints(fps: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``) whose closure
    joins exactly those connected by steps of at most three differing bits.

    ``fps`` is counted first: the halves are dealt to so many tasks that each holds about
    ``task_rows`` of them.
    """
    def emit(batches):
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(fp), 4096):
                side, half, owner = _emit_halves(fp[at:at + 4096])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side), pa.array(half.view(np.int64)), pa.array(owner.view(np.int64))],
                    names=["side", "half", "fp"])

    def link(batches):
        rows = pa.Table.from_batches(batches, schema=pa.schema(
            [("side", pa.int32()), ("half", pa.int64()), ("fp", pa.int64())]))
        side, half, fp = (rows.column(k).to_numpy() for k in range(3))
        for s in (0, 1):
            here = side == s
            a, b = _meet(s, half[here].view(np.uint64), fp[here].view(np.uint64))
            near = (a != b) & (np.bitwise_count(a ^ b) <= RADIUS)
            pairs = np.unique(np.stack([a[near], b[near]], axis=1).view(np.int64), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             names=["a", "b"])

    halves = fps.select("fp").mapInArrow(emit, "side int, half long, fp long")
    n_tasks = max(fps.sparkSession.sparkContext.defaultParallelism, fps.count() * HALVES // task_rows + 1)
    return halves.repartition(n_tasks, "side", "half").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = ID, text_col: str = TEXT,
                    shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document.

    ``component_id`` is the smallest doc_id that a chain of links reaches. NULL
    and empty texts have fingerprint zero and link like any other; repeated rows
    stay repeated; a NULL doc_id is never chosen as a component.
    """
    prints = written(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = written(prints.groupBy("fp").agg(F.min(ID).alias("least")), "fingerprint-classes")
    parts = connected_components(near_fingerprints(classes))
    placed = classes.join(parts, classes["fp"] == parts["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        ID, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_class(docs: DataFrame, id_col: str = ID, text_col: str = TEXT) -> DataFrame:
    """``docs`` with one row of each class of near-duplicate texts, all columns kept.
    ``docs`` is read twice, so write it first if it is costly to make. Two rows that share a
    name by chance are told apart by a second hash, so neither is lost."""
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.struct("*").alias("document"),
                        F.xxhash64(F.lit("again"), id_col, text_col).alias("again"))
    classes = near_duplicates(keyed.select("row", F.col(f"document.{text_col}").alias(TEXT)), "row")
    kept = classes.where(F.col(ID) == F.col("component_id")).select(F.col(ID).alias("row"))
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row", "again"]).select("document.*")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole corpus into classes of near-duplicate documents."""
    return near_duplicates(documents(spark, data_dir))
