"""Licence notices in texts: known phrases, and an exact set-similarity join.

A text block matches a notice template when it holds at least ``threshold`` of the
template's distinct words. Blocks have at most twice the template's number of words: they
are the short lines of a text and, as notices are often wrapped or stand within long
lines, all runs of that length, across line breaks. The search is a prefix-filtered
set join: words are ordered from rare to common over the whole corpus, and a
block can only match if it holds one of the template's rarest words, as many as
may be missing plus one. Blocks that pass are checked by length, by position (the
words still to come must suffice), and then exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import ID, documents, keyed_text, map_texts, split_batch

# Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences of common licence notices, and the label each one adds.
TEMPLATES = {
    "this work is licensed under the gnu general public license": "gpl-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl-notice",
    "licensed under the apache license version": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-notice",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "this work is licensed under a creative commons attribution license": "cc-by-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "all rights reserved": "all-rights-reserved",
    "all rights reserved no part may be reproduced without permission": "all-rights-reserved",
}
THRESHOLD = 0.9

# Bytes other than digits, letters and those of non-ASCII characters part words.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
BLOCKS = WORDS[:10] + b"\n" + WORDS[11:]


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]  # distinct, from rare to common
    needed: int
    run: int  # most words in a block

    @property
    def prefix(self) -> tuple[str, ...]:
        return self.words[: len(self.words) - self.needed + 1]

    def containment(self, block: set[str], n_words: int) -> float:
        """Share of the template's words in a block of ``n_words``, or 0 once it cannot match."""
        if len(block) < self.needed or n_words > self.run:
            return 0.0
        found = 0
        for k, word in enumerate(self.words):
            found += word in block
            if found + len(self.words) - k - 1 < self.needed:
                return 0.0
        return found / len(self.words)

    def run_containment(self, places: list[tuple[int, str]]) -> float:
        """Largest share of the template's words in one run of a text, or 0 without a
        match. ``places`` are positions and words, in order, of all templates' words."""
        places = [p for p in places if p[1] in self.words]
        inside, first, most = Counter(), 0, 0
        for at, word in places:
            inside[word] += 1
            while at - places[first][0] >= self.run:
                gone = places[first][1]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                first += 1
            most = max(most, len(inside))
        return most / len(self.words) if most >= self.needed else 0.0


def order_templates(docs: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD,
                    id_col: str = "doc_id", text_col: str = "text") -> list[Template]:
    """Templates with their words in the order of their frequency in all texts."""
    vocabulary = sorted({w for text in templates for w in text.split()})

    def count(batches):
        table = _matcher(vocabulary)
        for batch in batches:
            for part in split_batch(batch):
                total = Counter()
                for text in part.column(1).cast(pa.binary()).to_pylist():
                    total.update(w for _, w in table.iter(_latin(text.translate(WORDS))))
                yield pa.RecordBatch.from_pydict(
                    {"word": list(total), "n": list(total.values())},
                    schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counts = keyed_text(docs, id_col, text_col).mapInArrow(count, "word string, n long")
    seen = {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    out = []
    for text, label in templates.items():
        words = tuple(sorted(set(text.split()), key=lambda w: (seen.get(w, 0), w)))
        needed = max(1, math.ceil(threshold * len(words) - 1e-9))
        out.append(Template(label, words, needed, 2 * len(text.split())))
    return out


def _latin(text: bytes) -> str:
    """Bytes as characters of the same number, with a space at each end."""
    return f" {text.decode('latin-1')} "


def _matcher(words) -> ahocorasick.Automaton:
    table = ahocorasick.Automaton()
    for word in words:
        table.add_word(f" {word} ", word)
    table.make_automaton()
    return table


def scan_licences(docs: DataFrame, templates: list[Template], phrases=PHRASES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings per document: ``n_words``, ``n_base`` phrase places with
    the word positions of the first and last, ``base_labels``, ``labels`` and the
    best ``score``, 1 for a phrase, else the highest containment found.

    NULL and empty texts have no words and no labels. Repeated rows stay repeated.
    """
    schema = (f"{ID} long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")

    def scan(ids, texts):
        rare = _matcher({w for t in templates for w in t.prefix})
        known = {w.encode(): w for t in templates for w in t.words}
        rows = []
        for key, text in zip(ids, texts):
            words = text.translate(WORDS).split(b" ")
            words = [w for w in words if w]
            flat = _latin(b" ".join(words))
            places = sorted((at, p) for p in phrases for at in _places(flat, f" {p} "))
            base = {phrases[p] for _, p in places}
            found, score = set(base), 1.0 if places else 0.0
            hits = {w for _, w in rare.iter(flat)}
            if hits:
                spots = [(k, known[w]) for k, w in enumerate(words) if w in known]
                for template in templates:
                    share = 0.0 if hits.isdisjoint(template.prefix) else template.run_containment(spots)
                    if share:
                        found.add(template.label)
                        score = max(score, share)
                for block, n_words, close in _candidates(text, rare, templates):
                    share = close.containment(block, n_words)
                    if share:
                        found.add(close.label)
                        score = max(score, share)
            at = [flat.count(" ", 0, places[k][0]) for k in (0, -1)] if places else [None, None]
            rows.append((key, len(words), len(places), *at, ",".join(sorted(base)),
                         ",".join(sorted(found)), score))
        names = [c.split()[0] for c in schema.split(", ")]
        return dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}

    return map_texts(keyed_text(docs, id_col, text_col), schema, scan)


def _places(text: str, part: str):
    """Every position at which ``part`` starts."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _candidates(text: bytes, rare: ahocorasick.Automaton, templates: list[Template]):
    """Word sets and lengths of the lines that hold a prefix word, with the templates they may match."""
    for line in text.translate(BLOCKS).split(b"\n"):
        padded = _latin(b" ".join(line.split(b" ")))
        hits = {w for _, w in rare.iter(padded)}
        if hits:
            words = padded.split()
            block = set(words)
            for template in templates:
                if not hits.isdisjoint(template.prefix):
                    yield block, len(words), template


def licences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document of the corpus for licence notices."""
    docs = documents(spark, data_dir)
    return scan_licences(docs, order_templates(docs))
