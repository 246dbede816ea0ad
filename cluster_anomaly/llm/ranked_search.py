"""The best matching documents of each text item, by weighted common terms.

A document's score for an item sums, over the item's terms that it holds, the term's
weight (greater for rare terms) times a part that grows with the term's uses and falls
with the document's length.

A first scan counts, over all documents, how many hold each term. In the second, every
task takes its documents in blocks. Per item it packs which terms each document holds
into a bit mask and groups the documents by mask. No document of a mask can score
more than the mask's terms at their best in the block, so masks are evaluated from the
greatest such bound downwards, until the bound falls below the worst of the task's best
documents so far. Only these leave the task; ranking them gives the exact result.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cluster_anomaly.llm.licences import WORDS
from cluster_anomaly.llm.tables import ID, arrow_schema, documents, keyed_text, split_batch
from cluster_anomaly.session import read_table

TOP = 10
BLOCK_ITEMS = 2000  # items that are searched for in one scan
BLOCK_CELLS = 4 << 20  # documents times terms that a task handles at once
ALL_DOCUMENTS, ALL_TERMS = -1, -2  # names of the two totals among the term counts


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORDS).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each term of ``vocabulary``, by its number, and the totals of
    documents with a term and of terms."""
    schema = "term int, n long"
    columns = arrow_schema(schema)

    def count(batches):
        wanted, total = frozenset(vocabulary), Counter()
        for batch in batches:
            for part in split_batch(batch):
                for text in part.column(1).cast(pa.binary()).to_pylist():
                    found = terms(text)
                    total.update(wanted.intersection(found))
                    total[ALL_DOCUMENTS] += bool(found)
                    total[ALL_TERMS] += len(found)
        yield pa.RecordBatch.from_pydict(
            {"term": [vocabulary.get(t, t) for t in total], "n": list(total.values())}, columns)

    counted = docs.mapInArrow(count, schema).groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counted.collect()}


class Searcher:
    """Keeps the best documents of every item over the blocks of one task."""

    def __init__(self, items: list[np.ndarray], vocabulary: dict[bytes, int], counts: dict[int, int], top: int):
        self.items, self.vocabulary, self.top = items, vocabulary, top
        self.n_docs, self.n_terms = counts.get(ALL_DOCUMENTS, 0), counts.get(ALL_TERMS, 0)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * counts.get(t, 0) + 1)))
                                 for t in range(len(vocabulary))], dtype=np.int64)
        none = np.zeros(0, dtype=np.int64)
        self.best = [(none, none)] * len(items)  # document ids and scores, best first

    def add(self, ids: np.ndarray, texts: list[bytes]) -> None:
        """Search a block of documents."""
        values = np.zeros((len(texts), len(self.vocabulary)), dtype=np.int64)
        for row, text in zip(values, texts):
            found = terms(text)
            uses = Counter(map(self.vocabulary.get, found))
            uses.pop(None, None)
            if uses:
                at = np.fromiter(uses.keys(), np.int64, len(uses))
                tf = np.fromiter(uses.values(), np.int64, len(uses))
                length = 10 + 90 * len(found) * self.n_docs // self.n_terms
                row[at] = self.weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
        most = values.max(axis=0)
        held = values > 0
        for number, item in enumerate(self.items):
            self._search(number, ids, values, held[:, item], most[item], item)

    def _search(self, number, ids, values, held, most, item) -> None:
        """Merge a block's best documents for one item into those found before."""
        candidates = np.flatnonzero(held.any(axis=1))
        if not len(candidates):
            return
        masks = np.packbits(held[candidates], axis=1)
        masks = np.ascontiguousarray(masks).view(f"S{masks.shape[1]}").ravel()
        _, first, group = np.unique(masks, return_index=True, return_inverse=True)
        bound = held[candidates[first]] @ most
        order = np.argsort(-bound, kind="stable")
        members = candidates[np.argsort(np.argsort(order)[group], kind="stable")]  # by falling bound
        ends = np.cumsum(np.bincount(group, minlength=len(first))[order])
        done, mask = 0, 0
        while mask < len(order):
            kept_ids, kept = self.best[number]
            floor = kept[-1] if len(kept) == self.top else 1
            if bound[order[mask]] < floor:
                break  # neither this mask nor a later one can reach the best documents
            # As many masks at once as have twice the number of documents evaluated so far.
            mask = min(len(order), max(mask + 1, int(np.searchsorted(ends, 2 * done + self.top))))
            rows = members[done:ends[mask - 1]]
            done = ends[mask - 1]
            scores = np.concatenate([kept, values[np.ix_(rows, item)].sum(axis=1)])
            names = np.concatenate([kept_ids, ids[rows]])
            ranked = np.lexsort((names, -scores))[:self.top]
            self.best[number] = names[ranked], scores[ranked]


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = ID, text_col: str = "text",
                   block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each row of ``items``
    (``item_id, text``) with a score above 0, equal scores by ascending id.

    NULL and empty texts have no terms. Documents without an id count in the statistics
    but are not ranked; repeated rows are ranked each. Items that share an id are one
    item with the terms of all. Items are searched for in blocks of about ``block_items``,
    each in its own scan of the documents, so their number is not bounded.
    """
    keyed = keyed_text(docs, id_col, text_col)
    asked = keyed_text(items, "item_id", "text")
    n_blocks = max(1, math.ceil(items.count() / block_items))
    found = [_rank_block(keyed, asked.where(F.pmod(F.xxhash64(ID), F.lit(n_blocks)) == b).collect(), top)
             for b in range(n_blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), ID)
    return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "item_id", "rank", ID, "score")


def _rank_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents of every task for a bounded number of items."""
    held: dict[int | None, set[bytes]] = {}
    for key, text in items:
        held.setdefault(key, set()).update(terms(text.encode()))
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*held.values())))}
    counts = count_terms(docs, vocabulary)
    names = list(held)
    wanted = [np.array(sorted(vocabulary[t] for t in held[key]), dtype=np.int64) for key in names]
    schema = f"item_id long, {ID} long, score long"
    columns = arrow_schema(schema)
    rows = max(1, BLOCK_CELLS // max(1, len(vocabulary)))

    def search(batches):
        searcher = Searcher(wanted, vocabulary, counts, top)
        for batch in batches:
            for part in split_batch(batch):
                for start in range(0, part.num_rows, rows):
                    block = part.slice(start, rows)
                    searcher.add(block.column(0).to_numpy(), block.column(1).cast(pa.binary()).to_pylist())
        for name, (ids, scores) in zip(names, searcher.best):
            yield pa.RecordBatch.from_pydict({"item_id": [name] * len(ids), ID: ids, "score": scores}, columns)

    return docs.where(F.col(ID).isNotNull()).mapInArrow(search, schema)


def ranked_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents of the corpus for each benchmark item."""
    return rank_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
