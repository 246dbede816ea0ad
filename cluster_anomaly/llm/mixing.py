"""Mix documents to target domain weights by soft membership.

A classifier learned from a labelled table gives every document a probability of
belonging to each domain, from its words and from measures of its style. Each
document then gets a rate, the expected number of its copies in the mix, such that
the expected tokens of every domain meet their target.

The rates solve a nonnegative least-squares problem by projected gradient steps. A
step moves each document's rate along its probabilities, so the sum of all steps,
one number per domain, is enough to tell every rate. Spark sums the domains' tokens
over all documents once per step, and only these sums reach the driver.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import ID, TEXT, documents, unit_hash, written
from cluster_anomaly.session import read_table

LABELLED_ROWS = 20_000
MAX_STEPS = 40
TOLERANCE = 1e-4
# Words are told apart by so many hashes. As the words of a text depend on each other,
# they count together as no more than WORD_VOTES independent ones.
WORD_HASHES = 2048
WORD_VOTES = 20
# Shares of the mix's tokens from well-written and from rough documents.
TARGETS = {"good": 0.85, "rough": 0.15}
# By default no document goes below one copy, and the mix leaves this much room above
# that. Targets that need more room may enlarge the mix by up to MOST_ROOM.
LEAST_RATE = 1.0
ROOM = 1.05
MOST_ROOM = 8.0
# Upper bounds of the classes that each style measure falls into.
BOUNDS = {
    "signs": (0.001, 0.005, 0.02, 0.05, 0.1, 0.2),
    "spread": (0.1, 0.25, 0.4, 0.6, 0.8),
    "length": (20, 50, 200, 1000),
}


def with_features(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``style``, the classes of a text's style measures, and ``hashes`` of its distinct
    words. NULL texts count as empty."""
    whole, words, distinct = F.col("_text"), F.col("_words"), F.col("_distinct")
    values = {
        "signs": F.regexp_count(whole, F.lit(r"[#*$%&<>!|]")) / F.greatest(F.length(whole), F.lit(1)),
        "spread": F.size(distinct) / F.size(words),
        "length": F.size(words),
    }
    classes = [sum(((values[name] > bound).cast("int") for bound in bounds), F.lit(0))
               for name, bounds in BOUNDS.items()]
    out = docs.withColumn("_text", F.coalesce(text, F.lit(""))).withColumn("_words", F.split("_text", " "))
    out = out.withColumn("_distinct", F.array_distinct("_words"))
    return out.withColumn("style", F.array(*classes)).withColumn("hashes", F.transform(
        distinct, lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_HASHES)).cast("int"))).drop(
            "_text", "_words", "_distinct")


def learn_domains(featured: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Log weights ``[measure][class][domain]`` and ``[word hash][domain]`` of a naive Bayes
    classifier. The domains' log shares are the last measure's class 0.

    ``featured`` has ``domain, style, hashes`` of at most some ten thousand labelled rows.
    Domains without a labelled row get equal odds.
    """
    def counted(column: str, shape: tuple[int, ...]) -> np.ndarray:
        counts = np.ones((*shape, len(domains)))
        rows = featured.where(F.col("domain").isin(domains)).select(
            "domain", F.posexplode(column).alias("measure", "class"))
        keys = ["measure", "class"][2 - len(shape):]
        for r in rows.groupBy("domain", *keys).count().collect():
            counts[(*[r[key] for key in keys], domains.index(r["domain"]))] += r["count"]
        return counts

    width = max(map(len, BOUNDS.values())) + 1
    styles, words = counted("style", (len(BOUNDS), width)), counted("hashes", (WORD_HASHES,))
    share = np.zeros((1, width, len(domains)))
    share[0, 0] = np.log(styles[0].sum(axis=0) / styles[0].sum())
    return (np.concatenate([np.log(styles / styles.sum(axis=1, keepdims=True)), share]),
            np.log(words / words.sum(axis=0)))


def _numbers(values: np.ndarray) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def with_posterior(featured: DataFrame, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Replace ``style, hashes`` by ``posterior``, the probability of each domain."""
    styles, words = weights
    odds = []  # log odds against the first domain
    for k in range(1, styles.shape[2]):
        against = styles[:, :, k] - styles[:, :, 0]
        odd = F.lit(float(against[-1, 0]))
        for m in range(len(BOUNDS)):
            odd = odd + F.get(_numbers(against[m]), F.get("style", F.lit(m)))
        table, n = _numbers(words[:, k] - words[:, 0]), F.size("hashes")
        votes = F.aggregate("hashes", F.lit(0.0), lambda total, at: total + F.get(table, at))
        odds.append(odd + votes * F.least(n, F.lit(WORD_VOTES)) / n)
    out = featured.withColumn("_odds", F.array(F.lit(0.0), *odds)).drop("style", "hashes")
    out = out.withColumn("_odds", F.transform("_odds", lambda x: F.exp(x - F.array_max("_odds"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
    return out.withColumn("posterior", F.transform("_odds", lambda x: x / total)).drop("_odds")


def rate(steps: np.ndarray, least_rate: float) -> Column:
    """A document's rate after ``steps``, the sum of all gradient steps per domain."""
    moved = sum((F.get("posterior", F.lit(k)) * float(x) for k, x in enumerate(steps)), F.lit(0.0))
    return F.greatest(F.lit(float(least_rate)), F.lit(max(1.0, least_rate)) + moved)


def fit_rates(weighed: DataFrame, targets: list[float], least_rate: float = LEAST_RATE) -> np.ndarray:
    """Steps for :func:`rate` with which the domains' tokens meet the targets.

    ``weighed`` has ``posterior, tokens`` and is read once per step. The gradient of the
    squared misses is scaled by the overlap of domains among documents that can still
    move, and a step that hardly lessens the misses is halved. A mix that may drop
    documents keeps the corpus' size; else it is large enough for every domain to keep
    its share of ``least_rate``. Warns if the targets cannot be met.
    """
    count = len(targets)
    p = [F.get("posterior", F.lit(k)) for k in range(count)]
    aim = np.array(targets) / sum(targets)

    def sums(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each domain, and the overlap of domains."""
        now = weighed.select("tokens", "posterior", rate(steps, least_rate).alias("rate"))
        free = F.when(F.col("rate") > least_rate, F.col("tokens")).otherwise(0.0)
        row = now.agg(*[F.sum(F.col("tokens") * F.col("rate") * x) for x in p],
                      *[F.sum(free * x * y) for x in p for y in p]).first()
        values = np.array([x or 0.0 for x in row])
        return values[:count], values[count:].reshape(count, count)

    tokens = np.array([x or 0.0 for x in weighed.agg(*[F.sum(F.col("tokens") * x) for x in p]).first()])
    steps, total = np.zeros(count), tokens.sum()
    if not total:
        return steps
    least = least_rate * (tokens / total / np.maximum(aim, 1e-9)).max()
    room = ROOM
    while True:
        size = max(1.0, room * least)
        if least_rate:  # start with all documents free to move
            steps = np.full(count, size - max(1.0, least_rate))
        got, overlap = sums(steps)
        scale = 1.0
        for _ in range(MAX_STEPS):
            miss = size * aim - got / total
            if np.abs(miss).max() <= TOLERANCE:
                return steps
            step = np.linalg.solve(overlap / total + 1e-6 * np.eye(count), miss)
            next_got, next_overlap = sums(steps + scale * step)
            if np.linalg.norm(size * aim - next_got / total) < 0.99 * np.linalg.norm(miss):
                steps, got, overlap, scale = steps + scale * step, next_got, next_overlap, min(1.0, 2 * scale)
            elif scale < 0.02:
                break
            else:
                scale /= 2
        room *= 2
        if not least_rate or room > MOST_ROOM:
            warnings.warn(f"the mix has shares {(got / got.sum()).round(4).tolist()}, not {aim.tolist()}")
            return steps


def _weighed(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray], text: Column, key: Column) -> DataFrame:
    """Add ``tokens``, ``chance`` and ``posterior``."""
    text = F.coalesce(text, F.lit(""))
    return with_posterior(with_features(docs.withColumn("tokens", F.length(text) / 4.0).withColumn(
        "chance", unit_hash(key, text)), text), weights)


def _learn(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str, text_col: str):
    """The classifier's weights, from the texts of the labelled documents."""
    texts = docs.select(F.col(id_col).cast("long").alias(ID), F.col(text_col).alias(TEXT))
    known = texts.join(F.broadcast(labelled.select(ID, "domain")), ID)
    return learn_domains(written(with_features(known, F.col(TEXT)).select("domain", "style", "hashes"),
                                 "labelled"), domains)


def _copies(steps: np.ndarray, least_rate: float) -> Column:
    return F.floor(rate(steps, least_rate) + F.col("chance")).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS,
        id_col: str = ID, text_col: str = TEXT, least_rate: float = LEAST_RATE) -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` per row of ``docs``.

    ``posterior`` follows the order of ``targets``; ``tokens`` is an estimate from the
    length; ``copies`` is the rate rounded up or down by a hash of the row, so repeated
    rows get equal copies. ``labelled`` has ``doc_id, domain`` and is small enough to
    broadcast. NULL texts count as empty. With a ``least_rate`` of 0 documents can be
    weighted down as well.
    """
    weights = _learn(docs, labelled, list(targets), id_col, text_col)
    texts = docs.select(F.col(id_col).cast("long").alias(ID), F.col(text_col).alias(TEXT))
    weighed = written(_weighed(texts, weights, F.col(TEXT), F.col(ID)).drop(TEXT), "weighed")
    steps = fit_rates(weighed, list(targets.values()), least_rate)
    return weighed.select(ID, "tokens", "posterior", rate(steps, least_rate).alias("rate"),
                          _copies(steps, least_rate).alias("copies"))


def repeat_to_targets(docs: DataFrame, labelled: DataFrame,
                      targets: dict[str, float] = TARGETS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix` decides."""
    weights = _learn(docs, labelled, list(targets), ID, TEXT)
    whole = docs.select(F.struct("*").alias("document"))
    weighed = _weighed(whole, weights, F.col("document").getField(TEXT), F.col("document").getField(ID))
    steps = fit_rates(written(weighed.select("posterior", "tokens"), "weighed"), list(targets.values()))
    return weighed.select("document", F.explode(F.sequence(F.lit(1), _copies(steps, LEAST_RATE)))).select(
        "document.*")


def quality_domains(spark: SparkSession, data_dir: str, max_rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id, domain`` of at most ``max_rows`` labelled documents, by a hash of their key."""
    labels = read_table(spark, data_dir, "labels").where("quality in (0, 1)")
    return labels.select(ID, F.when(F.col("quality") == 1, "good").otherwise("rough").alias(
        "domain")).orderBy(F.xxhash64(ID), "domain").limit(max_rows)


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and number of copies of every document of the corpus."""
    return mix(documents(spark, data_dir), quality_domains(spark, data_dir), least_rate=0.0)
