"""The toxicity lexicon and the licence scan in small batches and against plain versions."""

import math
import re

import pytest

from cluster_anomaly.llm import licences, toxicity


@pytest.fixture
def small_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_batches_without_any_finding(spark, small_batches):
    texts = ["plain"] * 5 + ["MIT license"] + [None, ""] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = licences.scan_licences(docs, licences.order_templates(docs)).orderBy("doc_id").collect()
    assert [r.first_word for r in found] == [None] * 5 + [0] + [None] * 6
    labelled = spark.createDataFrame([(t, i % 2) for i, t in enumerate(["", "- ."] * 8)],
                                     "text string, toxic int").coalesce(1)
    assert toxicity.learn(labelled).weights == {}


def test_short_insults_are_learned_as_whole_words(spark):
    # Made-up insult "zug"; "zugspitze" is a harmless word that begins alike.
    rows = [("you zug there" if i % 4 == 0 else "the zugspitze is high there", int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"), exceptions=("zug line",))
    texts = ["what a ZUG", "a zugspitze walk", "the zug line", "z u g"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.score for r in toxicity.with_score(docs, lexicon).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > 0.3 > max(scores[1:])


def test_scores_equal_a_plain_search():
    # Made-up entries and texts.
    lexicon = toxicity.Lexicon({"blar": 2.0, "blarg": 3.0, "zu ": 1.5}, 1.2, -2.0, ("blarg cake", "zu hause"))
    texts = ["Blarg zu", "blarney, zuzu", "a blarg cake", "zu hause zu", "bl4rg " * 30 + "x" * 900, "", "cake blarg"]
    for text in texts:
        folded = toxicity.fold(text)
        total = sum(max((w for e, w in lexicon.weights.items() if folded.startswith(" " + e, at)), default=0)
                    for at in range(len(folded))
                    if not any(folded.startswith(" " + p, at) for p in lexicon.exceptions))
        density = 100 * total / max(len(folded.split()), 20)
        score = 1 / (1 + math.exp(-(lexicon.offset + lexicon.slope * math.log1p(density))))
        assert lexicon.score(lexicon.density(text, lexicon.matcher(), toxicity._Fold())) == pytest.approx(score)


def test_notices_equal_a_search_of_every_block(spark):
    far = " filler" * 300
    texts = [f"all{far} rights{far} reserved", f"x{far} all rights reserved{far}", "All rights\nreserved",
             "licensed under\ncc by sa", "licensed cc under x y by z sa", "cc by " * 3, "the mit\nlicense released under",
             "redistribution and use in source and binary forms with or without modification are", "a" * 2_000_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.scan_licences(docs, licences.order_templates(docs)).orderBy("doc_id").collect()
    for r, text in zip(found, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        labels = {label for phrase, label in licences.PHRASES.items()
                  if f" {phrase} " in f" {' '.join(words)} "}
        for template, label in licences.TEMPLATES.items():
            wanted, size = set(template.split()), 2 * len(template.split())
            most = max((len(wanted.intersection(words[i:i + size])) for i in range(max(1, len(words)))), default=0)
            if most >= 0.9 * len(wanted):
                labels.add(label)
        assert (r.n_words, r.labels) == (len(words), ",".join(sorted(labels)))
