"""The filter audit, ranked search and quality model against plain versions of their rules."""

import math
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cluster_anomaly.llm import filter_audit, quality_model, ranked_search
from cluster_anomaly.llm.tables import keyed_text

PROSE = " ".join(f"word{i} and" if i % 3 else f"term{i}" for i in range(150))
# Made-up texts: copies, signs, capitals, repeated words, and odd cases.
TEXTS = [PROSE, PROSE, None, "", PROSE + " $", "THE END " * 120, "a b " * 130, "é" * 40, PROSE.title(), PROSE + "\x0bx",
         "one two  Two\ttwo", "one two", "x" * 3000, PROSE, "two-one 2wo TWO é1", "\x1c\x85 one\x00two"]
SCHEMA = "doc_id long, text string, lang string, failed string, n string, part string"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with a repeated row, a NULL id, NULL parts and extra columns named like inner ones."""
    rows = [(i, t, (None, "en", "de")[i % 3], "f", "n", "p") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, PROSE, "en", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, i % 2, int(i % 5 == 0)) for i in range(12)] + [(13, None, 1), (99, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def plain_failures(rows):
    """The failed filters of every row, each judged by its own sentence."""
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" if len(words) < 200 else ""
        failed += "B" if 100 * len(set(words)) < 50 * len(words) else ""
        failed += "C" if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else ""
        failed += "D" if re.search(r"[#$%&*|]", text) else ""
        failed += "E" if r.doc_id is not None and any(
            o.doc_id is not None and o.doc_id < r.doc_id and (o.text or "") == text for o in rows) else ""
        yield r.doc_id, r.lang or "", failed


def test_filter_audit_in_every_order(docs, labels):
    known = {r.doc_id: r for r in labels.collect()}
    rows = list(plain_failures(docs.collect()))
    expected = {}
    for part in {p for _, p, _ in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [(known.get(d), f) for d, p, f in rows if p == part]
            for step, own in enumerate(order, 1):
                gone = [(k, f) for k, f in left if own in f]
                left = [(k, f) for k, f in left if own not in f]
                failing = [f for _, p, f in rows if p == part and own in f]
                expected[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), failing.count(own),
                    sum(k is not None and k.quality == 1 for k, _ in gone),
                    sum(k is not None and k.toxic == 1 for k, _ in gone)]
    found = filter_audit.audit_orders(filter_audit.failed_filters(docs), labels).collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                               r.toxic_lost] for r in found} == expected
    for r in found:
        assert r.shapley == sum(v[1] for (part, order, step), v in expected.items()
                                if part == r.part and order[step - 1] == r.filter_order[r.step - 1])


def test_filter_audit_of_empty_tables(docs, labels):
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs.limit(0)), labels).count() == 0
    found = filter_audit.audit_orders(filter_audit.failed_filters(docs), labels.limit(0))
    assert found.agg(F.sum("good_lost"), F.sum("toxic_lost"), F.count("*")).first()[:] == (0, 0, 3 * 600)


def plain_ranking(docs, items, top):
    """Score every document for every item, one term at a time."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(d, term.findall((t or "").translate(lower))) for d, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    out = {}
    for item, text in items:
        scores = []
        wanted = set(term.findall((text or "").translate(lower)))
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in t for _, t in texts) + 1)))
                  for w in wanted}
        for doc, found in texts:
            m = 10 + (90 * len(found) * n_docs) // n_terms
            score = sum(weight[w] * (10**9 * found.count(w) // (1000 * found.count(w) + 8 * m))
                        for w in wanted.intersection(found))
            if score and doc is not None:
                scores.append((-score, doc))
        out[item] = [(d, -s) for s, d in sorted(scores)[:top]]
    return out


def search(docs, items, **options):
    found = {}
    for r in ranked_search.rank_documents(docs, items, **options).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert len(found[r.item_id]) == r["rank"]
    return found


def test_ranked_search_on_odd_texts(spark, docs):
    items = [(1, "one TWO two"), (2, None), (3, "nowhere"), (4, "word1 term3 word200 and"), (5, "é1-2wo x")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], items, 10)
    assert search(docs, table) == {k: v for k, v in expected.items() if v}
    assert search(docs, table, block_items=2) == search(docs, table)
    assert search(docs.limit(0), table) == search(docs, table.limit(0)) == {}


def test_ranked_search_over_many_blocks(spark, monkeypatch):
    """Skewed words, equal scores, and blocks so small that later ones are cut short."""
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", 2000)
    rng = np.random.default_rng(2)
    rows = [(int(i), " ".join(f"w{w}" for w in rng.zipf(1.3, rng.integers(1, 60)) % 300)) for i in range(700)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(40)]
    items = [(i, " ".join(f"w{w}" for w in rng.integers(0, 300, 25))) for i in range(12)]
    items.append((50, rows[0][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert search(docs, spark.createDataFrame(items, "item_id long, text string")) == plain_ranking(rows, items, 10)


def test_quality_of_unseen_texts(spark):
    """Made-up prose, and rough texts that shout or stutter."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        words = [f"w{w}" for w in rng.zipf(1.4, 80) % 500]
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words] if i % 2 else words[:2] * 40
        rows.append((i, " ".join(words), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = keyed_text(table.drop("quality").unionByName(spark.createDataFrame(
        [(2000, None), (2001, ""), (None, "w1")], "doc_id long, text string")))
    vectors = quality_model.word_vectors(docs)
    model = quality_model.learn_quality(docs, table.where("doc_id < 600"), vectors)
    scores = {r.doc_id: r.score for r in quality_model.with_quality(docs, vectors, model).collect()}
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows[600:]]
    assert np.mean(right) > 0.97 and len(scores) == 903
    assert all(0 <= s <= 1 for s in scores.values()) and scores[2000] == scores[2001]


def test_quality_without_both_labels(spark):
    docs = keyed_text(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"))
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    vectors = quality_model.word_vectors(docs)
    assert quality_model.learn_quality(docs, labels, vectors) == 1.0
    assert quality_model.learn_quality(docs, labels.limit(0), vectors) == 0.5
    assert quality_model.with_quality(docs.limit(0), quality_model.word_vectors(docs.limit(0)), 0.5).count() == 0
