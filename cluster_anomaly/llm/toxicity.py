"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs used as letters become plain Latin letters, everything else that
is no letter becomes a space. Lexicon entries are word beginnings, or whole words if
they are short, each with a weight. The weights found outside exception phrases are summed, divided by the
length of the text, and turned into a probability by a fitted logistic curve.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import ID, TEXT, arrow_schema, documents, keyed_text, split_batch
from cluster_anomaly.session import read_table

# Letters of other scripts that look like Latin ones, and signs used as letters.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһαορετικν0134578@$", "aeopcyxijsdhaopetikvoieastbas")
# Harmless phrases that hold a lexicon word.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "pathetic fallacy", "clown fish", "idiot proof",
              "pond scum", "sore loser", "stupid simple")
THRESHOLD = 0.7
PREFIX_CHARS = (4, 5, 6, 7, 8)
TRAINING_ROWS = 20_000
MIN_SUPPORT = 5


class _Fold(dict):
    """Translation table that keeps letters and turns all else into spaces."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        self[code] = LOOKALIKES.get(code, code if char.isalpha() else 32)
        return self[code]


def fold(text: str, table: _Fold | None = None) -> str:
    """Folded words of a text, one space around each."""
    return " " + " ".join(text.lower().translate(table or _Fold()).split()) + " "


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the curve from weight density to score."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase}", (len(phrase), 0.0))
        found.make_automaton()
        return found

    def density(self, text: str, matcher: ahocorasick.Automaton, table: _Fold) -> float:
        """Weight per hundred words, each place counted once by its longest entry."""
        folded = fold(text, table)
        best: dict[int, tuple[int, float]] = {}
        for end, (size, weight) in matcher.iter(folded) if self.weights else ():
            start = end - size
            best[start] = max(best.get(start, (0, 0.0)), (size, weight))
        excused, total = -1, 0.0
        for start, (size, weight) in sorted(best.items()):
            if weight == 0.0:
                excused = start + size
            elif start > excused:
                total += weight
        return 100.0 * total / max(folded.count(" ") - 1, 20)

    def score(self, density: float) -> float:
        z = self.offset + self.slope * math.log1p(density)
        return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, z))))


def learn(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the lexicon and the curve from ``text`` and ``toxic`` (0 or 1).

    Spark counts, for each word beginning, the toxic and the other texts that
    hold it; entries are those far commoner in toxic texts, with at least
    ``MIN_SUPPORT`` of them. A word shorter than every beginning counts as a whole
    word and ends in a space. Rows without a label are left out; without both labels
    the lexicon is empty.
    """
    schema = "term string, clean long, toxic long"
    columns = arrow_schema(schema)
    rows = labelled.where("toxic in (0, 1)").select(F.coalesce(TEXT, F.lit("")).alias(TEXT),
                                                    F.col("toxic").cast("int").alias("toxic"))

    def terms(batches):
        table = _Fold()
        for batch in batches:
            for part in split_batch(batch, 4 << 20):
                count: dict[str, list[int]] = {}
                for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = {w if len(w) >= PREFIX_CHARS[0] else w + " "
                             for w in fold(text, table).split()}
                    for term in words | {w[:n] for w in words for n in PREFIX_CHARS if len(w) > n}:
                        count.setdefault(term, [0, 0])[toxic] += 1
                yield pa.RecordBatch.from_pydict({
                    "term": list(count), "clean": [c for c, _ in count.values()],
                    "toxic": [t for _, t in count.values()]}, columns)

    n = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return Lexicon({}, exceptions=exceptions)
    odds = F.log((F.col("toxic") + 0.5) / n[1]) - F.log((F.col("clean") + 0.5) / n[0])
    counted = rows.mapInArrow(terms, schema).groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    top = counted.where(F.col("toxic") >= MIN_SUPPORT).withColumn("odds", odds).where(
        "odds > 2.5 and toxic > clean").collect()
    top.sort(key=lambda r: (-r["odds"] * math.sqrt(r["toxic"]), -len(r["term"]), r["term"]))
    weights: dict[str, float] = {}
    held: dict[str, int] = {}  # toxic texts that chosen entries explain, by beginning
    for r in top:
        term, n_toxic = r["term"], r["toxic"]
        beginnings = [term[:k] for k in range(1, len(term) + 1)]
        # Skip what a chosen beginning covers, and beginnings that add next to nothing.
        if held.get(term, 0) < 0.9 * n_toxic and not any(b in weights for b in beginnings):
            weights[term] = float(r["odds"])
            for b in beginnings:
                held[b] = held.get(b, 0) + n_toxic
    return _fit_curve(rows, Lexicon(weights, exceptions=exceptions))


def _fit_curve(rows: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the logistic curve on a histogram of log densities per label."""
    def densities(batches):
        table, matcher = _Fold(), lexicon.matcher()
        for batch in batches:
            bins = [round(20 * math.log1p(lexicon.density(t, matcher, table)))
                    for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bins, pa.int64()), batch.column(1)],
                                             names=["bin", "toxic"])

    table = rows.mapInArrow(densities, "bin long, toxic int").groupBy("bin", "toxic").count().collect()
    x = np.array([r["bin"] / 20 for r in table])
    y = np.array([r["toxic"] for r in table], dtype=float)
    n = np.array([r["count"] for r in table], dtype=float)
    beta, basis = np.zeros(2), np.stack([np.ones_like(x), x])
    for _ in range(30):  # Newton steps with a small ridge, which keeps separable data finite
        p = 1 / (1 + np.exp(-np.clip(beta @ basis, -30, 30)))
        hessian = (basis * (n * p * (1 - p))) @ basis.T + np.eye(2)
        beta += np.linalg.solve(hessian, basis @ (n * (y - p)) - beta)
    return Lexicon(lexicon.weights, float(max(beta[1], 0.0)), float(beta[0]), lexicon.exceptions)


def with_score(docs: DataFrame, lexicon: Lexicon, id_col: str = ID, text_col: str = TEXT) -> DataFrame:
    """``doc_id, score`` per row; NULL and empty texts score as texts without a match."""
    def run(batches):
        table, matcher = _Fold(), lexicon.matcher()
        for batch in batches:
            scores = [lexicon.score(lexicon.density(t, matcher, table))
                      for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=[ID, "score"])

    return keyed_text(docs, id_col, text_col).mapInArrow(run, f"{ID} long, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = TEXT,
               threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` that score below ``threshold``, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches):
        table, matcher = _Fold(), lexicon.matcher()
        for batch in batches:
            yield batch.filter(pa.array(
                [lexicon.score(lexicon.density(t or "", matcher, table)) < threshold
                 for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(column: str = ID):
    """Whether a row's labels are kept from training: one row in three, by key."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def learn_from_corpus(spark: SparkSession, docs: DataFrame, data_dir: str,
                      max_rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn from at most ``max_rows`` labelled documents that are not held out,
    chosen by a hash of their key."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).where("toxic in (0, 1)")
    chosen = labels.select(ID, "toxic").orderBy(F.xxhash64(ID), "toxic").limit(max_rows)
    return learn(keyed_text(docs).join(F.broadcast(chosen), ID))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus."""
    docs = documents(spark, data_dir)
    scored = with_score(docs, learn_from_corpus(spark, docs, data_dir))
    return scored.select(ID, held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
