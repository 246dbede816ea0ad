"""SentencePiece encoding and decoding with each distinct word encoded once.

A piece never continues past a space into a new word, so the pieces of a text are
those of its marked words in turn. The model itself segments every distinct word,
in its own merge order, and a table of known words serves all their repeats.

Characters without a piece become byte pieces, and so does a literal space mark,
so decoding restores every text exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cluster_anomaly.llm.tables import ID, documents, keyed_text, split_batch

MARK = "▁"
MAX_KNOWN_WORDS = 100_000
MARKED_WORD = re.compile(" *[^ ]+| +$")
# A character that no vocabulary holds. Nothing merges with it, so what follows it is
# encoded as in the middle of a text, without the space put before a first word.
GUARD = "\U0010fffd"


@dataclass(frozen=True)
class Vocabulary:
    """A serialised model, the ids of its byte pieces, and the text that each id stands for."""

    model: bytes
    byte_ids: list[int]
    raw: list[bytes]

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids, raw = [0] * 256, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                raw.append(b"")
            elif MARK in piece.lstrip(MARK):
                raise ValueError(f"piece {piece!r} spans words, which are encoded one by one")
            else:
                raw.append(piece.replace(MARK, " ").encode())
        return cls(model.serialized_model_proto(), byte_ids, raw)

    def decode(self, ids) -> str:
        """Text of a document's ids, without the space put before its first word."""
        return b"".join([self.raw[i] for i in ids])[1:].decode("utf-8", "replace")


class PieceEncoder:
    """Encodes texts and keeps the ids of the words it has met, as bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.model = SentencePieceProcessor(model_proto=vocabulary.model)
        self.guard_ids = len(self.model.encode(GUARD))
        self.mark_ids = [vocabulary.byte_ids[b] for b in MARK.encode()]
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Encode all words that are not known yet."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        new = [(word, word.split(MARK)) for word in words - self.known.keys()]
        found = iter(self.model.encode([GUARD + p for _, parts in new for p in parts], num_threads=1))
        for word, parts in new:
            ids = next(found)[self.guard_ids:]
            for _ in parts[1:]:  # a literal mark must not turn into a space
                ids += self.mark_ids + next(found)[self.guard_ids:]
            self.known[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        split = [MARKED_WORD.findall(" " + t) if t else [] for t in texts]
        self.learn(set().union(*split))
        known = self.known
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in split]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = ID,
                     text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, tokens, restored`` per row; ``restored`` says that
    decoding the tokens gives the text back. NULL texts count as empty."""
    vocabulary = Vocabulary.load(model_path)

    def run(batches):
        encoder = PieceEncoder(vocabulary)
        for batch in batches:
            for part in split_batch(batch, 2 << 20):
                texts = part.column(1).to_pylist()
                ids = encoder.encode(texts)
                same = [vocabulary.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate([np.empty(0, np.int32), *ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(same)],
                    names=[ID, "n_tokens", "tokens", "restored"])

    return keyed_text(docs, id_col, text_col).mapInArrow(
        run, f"{ID} long, n_tokens long, tokens array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, tokens``; NULL tokens give an empty text."""
    vocabulary = Vocabulary.load(model_path)

    def run(batches):
        for batch in batches:
            texts = [vocabulary.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=[ID, "text"])

    return encoded.select(F.col(ID).cast("long").alias(ID), "tokens").mapInArrow(
        run, f"{ID} long, text string")


def pieces_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the whole corpus with the public 32,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
