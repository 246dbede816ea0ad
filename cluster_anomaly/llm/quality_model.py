"""Quality scores from word vectors and a small neural network.

Word vectors come from random indexing. Every word has a fixed sparse random vector, its
index vector; adding up those of its neighbours over the whole corpus gives its context
vector, so words used alike get similar ones. A text is pooled into the mean of both
vectors over its words, the length of that mean, which is great where few words make up a
text, and the share of words that follow themselves. A network with one hidden layer turns
this into a probability, which a temperature, fitted on texts that the training did not
see, keeps honest.

Words share ``VOCABULARY`` slots by a hash. This bounds the vectors' table, which is
summed by Spark and then sent to every task, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import ID, TEXT, arrow_schema, documents, keyed_text, split_batch
from cluster_anomaly.llm.toxicity import held_out
from cluster_anomaly.session import read_table

VOCABULARY = 1 << 14
DIMENSIONS = 32
NONZERO = 2  # entries of an index vector that are not 0
WINDOW = 1  # neighbours on each side
HIDDEN = 32
TRAINING_ROWS = 20_000
THRESHOLD = 0.5


def word_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all words of some texts, and the number of words of each text.
    Words are parted by ASCII white space."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64, sizes.sum())
    return hashes % VOCABULARY, sizes


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every slot's index vector."""
    rng = np.random.default_rng(11)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (VOCABULARY, 1)), axis=1)[:, :NONZERO]
    return places, rng.choice([-1.0, 1.0], (VOCABULARY, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Index and context vector of every slot, from all texts of a :func:`keyed_text` table."""
    names = [f"v{k}" for k in range(DIMENSIONS)]
    schema = "slot int, " + ", ".join(f"{n} double" for n in names)
    columns = arrow_schema(schema)

    def neighbours(batches):
        places, signs = index_vectors()
        total = np.zeros(VOCABULARY * DIMENSIONS)
        for batch in batches:
            for part in split_batch(batch, 2 << 20):
                words, sizes = word_slots(part.column(1).cast(pa.binary()).to_pylist())
                text = np.repeat(np.arange(len(sizes)), sizes)
                for gap in range(1, WINDOW + 1):
                    near = text[gap:] == text[:-gap]
                    left, right = words[:-gap][near], words[gap:][near]
                    for word, other in ((left, right), (right, left)):
                        at = (word * DIMENSIONS)[:, None] + places[other]
                        total += np.bincount(at.ravel(), signs[other].ravel(), len(total))
        table = total.reshape(VOCABULARY, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), *(pa.array(table[used, k]) for k in range(DIMENSIONS))], schema=columns)

    summed = docs.mapInArrow(neighbours, schema).groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    context = np.zeros((VOCABULARY, DIMENSIONS))
    context[summed["slot"]] = summed[names]
    length = np.linalg.norm(context, axis=1, keepdims=True)
    context /= np.maximum(length, 1.0)
    places, signs = index_vectors()
    index = np.zeros_like(context)
    np.put_along_axis(index, places, signs, axis=1)
    return np.hstack([index, context]).astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """One row of pooled word vectors for each text; zeros for a text without a word."""
    words, sizes = word_slots(texts)
    x = np.zeros((len(texts), vectors.shape[1] + 2))
    some = np.flatnonzero(sizes)
    if len(some):
        starts = (np.cumsum(sizes) - sizes)[some]
        again = np.append(False, words[1:] == words[:-1])
        again[starts] = False
        each = np.split(np.take(vectors, words, axis=0), starts[1:])
        x[some, :-2] = [np.ones(len(v), np.float32) @ v / len(v) for v in each]
        x[some, -2] = np.linalg.norm(x[some, :DIMENSIONS], axis=1)
        x[some, -1] = np.add.reduceat(again, starts, dtype=float) / sizes[some]
    return x


@dataclass
class Network:
    """Two layers: ``tanh`` units, then one output whose logit is divided by ``temperature``."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.inner + self.inner_bias)
        return hidden @ self.outer + self.outer_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, batch: int = 128, rate: float = 0.003,
        decay: float = 1e-4) -> Network:
    """Train the network on four fifths of the rows and its temperature on the others."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(x))
    train, rest = order[len(x) // 5:], order[:len(x) // 5]
    scale = x[train].std(axis=0) + 1e-6
    net = Network(x[train].mean(axis=0), scale, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
                  np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
    weights = [net.inner, net.inner_bias, net.outer, np.zeros(1)]
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(rounds):  # Adam on shuffled batches
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            z = (x[rows] - net.mean) / net.scale
            hidden = np.tanh(z @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            step += 1
            for k, slope in enumerate((z.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                slope = slope + decay * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                weights[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    net.outer_bias = float(weights[3][0])
    if len(rest):
        logits = net.logits(x[rest])
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(y[rest] == 1, -1, 1) * logits / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray,
                  max_rows: int = TRAINING_ROWS) -> Network | float:
    """Train on at most ``max_rows`` labelled documents (``doc_id, quality`` 0 or 1), chosen by
    a hash of their id. Labels of one kind only, or none, give a constant instead."""
    chosen = labels.where("quality in (0, 1)").select(ID, "quality").orderBy(F.xxhash64(ID), "quality").limit(max_rows)
    schema = "quality int, pooled array<float>"
    columns = arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches):
        for batch in batches:
            for part in split_batch(batch, 2 << 20):
                x = pooled(part.column(1).cast(pa.binary()).to_pylist(), shared.value)
                yield pa.RecordBatch.from_pydict({"quality": part.column(0), "pooled": list(x)}, columns)

    rows = docs.join(F.broadcast(chosen), ID).select(F.col("quality").cast("int"), TEXT).mapInArrow(
        features, schema).toPandas()
    y = rows["quality"].to_numpy(float)
    if len(set(y)) < 2:
        return float(y.mean()) if len(y) else 0.5
    # The rows come in any order; sorting them makes training repeatable.
    x = np.stack(rows["pooled"]).astype(float)
    order = np.lexsort((*x.T[:3], y))
    return fit(x[order], y[order])


def with_quality(docs: DataFrame, vectors: np.ndarray, model: Network | float) -> DataFrame:
    """``doc_id, score`` of every row of a :func:`keyed_text` table, the probability of good
    quality. NULL and empty texts score as the network judges a text of zeros."""
    schema = f"{ID} long, score double"
    columns = arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast((vectors, model))

    def run(batches):
        table, net = shared.value
        for batch in batches:
            for part in split_batch(batch, 2 << 20):
                x = pooled(part.column(1).cast(pa.binary()).to_pylist(), table)
                scores = np.full(len(x), net) if isinstance(net, float) else net.probability(x)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], schema=columns)

    return docs.mapInArrow(run, schema)


def quality_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus, learning only from labels that are not held out."""
    docs = keyed_text(documents(spark, data_dir))
    vectors = word_vectors(docs)
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()), vectors)
    return with_quality(docs, vectors, model).select(
        ID, held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
