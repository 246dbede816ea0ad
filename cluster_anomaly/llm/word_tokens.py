"""Token ids of whole texts, with each distinct word encoded once.

The tokenizer splits texts at white space before it merges, so a text's ids are
the ids of its words in turn. Words repeat far more often than they are new,
which makes a table of known words several times faster than encoding texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cluster_anomaly.llm.tables import ID, TEXT, split_batch

MAX_KNOWN_WORDS = 500_000
# Latin letters and then ASCII signs: two parts that are merged separately.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
# The printable character that stands for each byte in a byte-level vocabulary.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordEncoder(dict):
    """Maps a word to its token ids as little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, tokenizer_json: str, width: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = f"<u{width}"
        self.parts: dict[str, bytes] = {}
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
            self.parts.clear()
            self[""] = b""
        plain = PLAIN_WORD.fullmatch(word)
        if plain:
            out = b"".join([self._merge(p) for p in plain.groups() if p])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            out = np.array(ids, dtype=self.kind).tobytes()
        self[word] = out
        return out

    def _merge(self, part: str) -> bytes:
        """Ids of a part that the tokenizer never splits, straight from its model."""
        part = part.lower()
        if part not in self.parts:
            spelt = part.encode().decode("latin-1").translate(BYTE_CHARS)
            ids = [t.id for t in self.tokenizer.model.tokenize(spelt)]
            self.parts[part] = np.array(ids, dtype=self.kind).tobytes()
        return self.parts[part]

    def encode(self, text: str) -> bytes:
        return b"".join([self[w] for w in text.replace("\n", " ").split(" ")])


def token_rows(docs: DataFrame, tokenizer_path: str, end_id: int, width: int = 4) -> DataFrame:
    """``doc_id, ids``: each text's token ids and the end-of-document id, as bytes."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = int(end_id).to_bytes(width, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json, width)
        for batch in batches:
            for part in split_batch(batch):
                ids = [encoder.encode(t) + end for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())],
                                                 names=[ID, "ids"])

    return docs.select(ID, TEXT).mapInArrow(run, f"{ID} long, ids binary")
