"""Compressed token files: interleaved range asymmetric numeral systems (rANS).

One frequency table, counted over all documents, is shared by every block. A
block holds whole documents in doc_id order and is decoded on its own: it stores
the coder's states as its checkpoint, the documents' lengths, how many ids come
before it in its part, and a checksum. Inside a block many coders run
interleaved, one per lane, so that each step is one NumPy operation over all lanes.

The blocks are rows of a Parquet table, so Spark's committer makes a file appear
only when it is complete, and any store that Spark can write works.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import ID, documents, keyed_text, written
from cluster_anomaly.llm.word_tokens import token_rows
from cluster_anomaly.session import scratch_path

SCALE = 20  # frequencies sum to 2 ** SCALE
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32)
WORD = np.uint64(32)
LANES = 2048
BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = ("part int, seq int, before long, doc_ids array<long>, lengths array<int>, "
                "states binary, words binary, crc long")


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2 ** SCALE``, at least 1 for every id seen."""
    seen = np.flatnonzero(counts)
    out = np.zeros(len(counts), dtype=np.int64)
    if len(seen):
        room = (1 << SCALE) - len(seen)
        out[seen] = 1 + np.floor(counts[seen] / counts.sum() * room).astype(np.int64)
        out[seen[np.argmax(counts[seen])]] += (1 << SCALE) - out.sum()
    return out


class Coder:
    """Encodes and decodes one block's ids under a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.freq = frequencies.astype(np.uint64)
        self.start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        lanes = min(LANES, max(len(ids), 1))
        state = np.full(lanes, LOW, dtype=np.uint64)
        words = []
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes) if len(ids) else ():
            part = ids[at:at + lanes]
            x, freq = state[:len(part)], self.freq[part]
            full = x >= freq << np.uint64(63 - SCALE)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD, x)
            whole = x // freq
            state[:len(part)] = (whole << np.uint64(SCALE)) + (x - whole * freq) + self.start[part]
        stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
        return state.astype("<u8").tobytes(), stream.tobytes()

    def decode(self, states: bytes, words: bytes, count: int) -> np.ndarray:
        state = np.frombuffer(states, "<u8").copy()
        stream, used, lanes = np.frombuffer(words, "<u4"), 0, len(state)
        out = np.empty(count, dtype=np.uint32)
        for at in range(0, count, lanes):
            x = state[:min(lanes, count - at)]
            slot = x & np.uint64((1 << SCALE) - 1)
            ids = self.symbol[slot]
            out[at:at + len(x)] = ids
            x = self.freq[ids] * (x >> np.uint64(SCALE)) + slot - self.start[ids]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << WORD) | stream[used:used + len(short)]
            used += len(short)
            state[:len(x)] = x
        return out


def count_ids(tokens: DataFrame, width: int) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary."""
    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                part = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"))
                if len(part) > len(total):
                    total = np.pad(total, (0, len(part) - len(total)))
                total[:len(part)] += part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    out[rows["id"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return out


def write_token_file(tokens: DataFrame, path: str, frequencies: np.ndarray, width: int) -> None:
    """Write ``doc_id, ids`` rows as blocks in ascending doc_id order."""
    def encode(batches):
        coder, seq, before = Coder(frequencies), 0, 0
        part = _partition_id()
        keys, texts, held = [], [], 0

        def block():
            ids = np.frombuffer(b"".join(texts), f"<u{width}")
            states, words = coder.encode(ids)
            return pa.RecordBatch.from_pydict({
                "part": [part], "seq": [seq], "before": [before], "doc_ids": [keys],
                "lengths": [[len(t) // width for t in texts]], "states": [states], "words": [words],
                "crc": [zlib.crc32(ids.astype("<u4"))]}, schema=_block_schema())

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(key)
                texts.append(ids)
                held += len(ids) // width
                if held >= BLOCK_TOKENS:
                    yield block()
                    seq, before, keys, texts, held = seq + 1, before + held, [], [], 0
        if keys:
            yield block()

    tokens.repartitionByRange(ID).sortWithinPartitions(ID).select(ID, "ids").mapInArrow(
        encode, BLOCK_SCHEMA).write.parquet(path)


def _partition_id() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _block_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("before", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                      ("states", pa.binary()), ("words", pa.binary()), ("crc", pa.int64())])


def read_token_file(spark: SparkSession, path: str, frequencies: np.ndarray) -> DataFrame:
    """``doc_id, start, ids`` of every document: ``start`` counts the ids of all
    documents before it, ``ids`` are little-endian unsigned 32-bit integers.
    A block whose checksum differs fails the job."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))  # one row per range of documents
    offset = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    placed = blocks.join(F.broadcast(parts.select("part", offset.alias("offset"))), "part").select(
        (F.col("offset") + F.col("before")).alias("first"), "doc_ids", "lengths", "states", "words",
        "crc")

    def decode(batches):
        coder = Coder(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                first, keys, lengths, states, words, crc = (
                    batch.column(k)[row].as_py() for k in range(6))
                ends = np.cumsum([0, *lengths])
                ids = coder.decode(states, words, int(ends[-1])).astype("<u4")
                if zlib.crc32(ids) != crc:
                    raise ValueError(f"token block at id {first} is damaged")
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(first + ends[:-1]),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=[ID, "start", "ids"])

    return placed.mapInArrow(decode, f"{ID} long, start long, ids binary")


def token_file_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as a token file and summarise every document read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = token_rows(keyed_text(documents(spark, data_dir)),
                      os.path.join(folder, "word_bpe_49k.json"), end_id=1, width=2)
    tokens = written(rows, "tokens")
    frequencies = scaled_frequencies(count_ids(tokens, width=2))
    path = scratch_path(spark, "token-file")
    write_token_file(tokens, path, frequencies, width=2)
    return read_token_file(spark, path, frequencies).select(
        ID, "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
