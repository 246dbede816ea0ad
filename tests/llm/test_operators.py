"""The text operators against plain versions of their rules, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cluster_anomaly.llm import (licences, mixing, neighbours, pieces, quality_rules, repeated_text,
                                 simhash, token_counts, token_files, toxicity, word_tokens)
from cluster_anomaly.llm.tables import keyed_text, written

PASSAGE = "".join(chr(97 + (i * i + i // 7) % 26) + " " * (i % 6 == 5) for i in range(330))
# Made-up texts: copies, near copies, a shared passage, junk, and odd cases.
TEXTS = [
    None, "", " ", "a", "A  b\tc\n\n", "é" * 300, "x" * 900, PASSAGE, PASSAGE, "intro " + PASSAGE + " end",
    "other start " + PASSAGE[20:260] + " other end", PASSAGE[:199], PASSAGE[:200], PASSAGE[100:] + PASSAGE,
    "one two three four\none two three four\n\n", "This work is licensed under the GNU General Public License.",
    "Licensed under CC BY-NC 4.0.\nMIT License, mit license", "say ▁ and \U0001f600  twice", "it's 42 <|x|> İ ok",
    "\x1c odd   space",
]
SCHEMA = "doc_id long, text string, row string, fp string, words string, core string"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with a repeated row, a NULL key and extra columns named like inner ones."""
    rows = [(i, t, "r", None, "w", "c") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "lonely", None, None, None, None)], SCHEMA)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert quality_rules.filter_quality(none).count() == 0
    assert repeated_text.summarise_repeats(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert toxicity.learn(none.withColumn("toxic", F.lit(1))).weights == {}
    assert licences.scan_licences(none, licences.order_templates(none)).count() == 0
    assert mixing.mix(none, spark.createDataFrame([], "doc_id long, domain string")).count() == 0


def test_repeated_passages(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    uses = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = []
    for key, text in rows:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - 199):
            if uses[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if text else 0
        expected.append((key, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = [tuple(r) for r in repeated_text.summarise_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    cleaned = repeated_text.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert {r.text for r in cleaned.where("doc_id in (0, 7, 8)").collect()} == {None, ""}


def test_quality_measures(docs):
    found = {r.doc_id: r for r in quality_rules.filter_quality(docs).collect()}
    for r in docs.collect():
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        uses = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeat = {i + k for i in range(len(words) - 2) for k in range(3) if uses[tuple(words[i:i + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        got = found[r.doc_id]
        assert (got.n_words, got.word_chars, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeat))
        assert got.base_failed == (len(words) < 50 or 100 * len(repeat) > 50 * len(words))


def _plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _groups(points):
    """Connected components of values at most three bits apart, by comparing all pairs."""
    group = {p: p for p in points}
    for a in points:
        for b in points:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    return group


def test_near_duplicates(docs):
    prints = {r.doc_id: _plain_fingerprint((r.text or "").encode()) for r in docs.collect()}
    group = _groups(sorted(set(prints.values())))
    for r in simhash.near_duplicates(docs).collect():
        assert int(r.fingerprint, 16) == prints[r.doc_id]
        same = [d for d in prints if d is not None and group[prints[d]] == group[prints[r.doc_id]]]
        assert r.component_id == min(same, default=None)
    assert simhash.keep_one_per_class(docs).count() == len(set(group.values()))


def test_ball_hashing_loses_no_link(spark):
    rng = np.random.default_rng(3)
    points = set()
    for start in rng.integers(0, 1 << 63, 12):
        point = int(start) << 1
        for _ in range(25):
            points.add(point)
            for bit in rng.choice(64, rng.integers(1, 5), replace=False):
                point ^= 1 << int(bit)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.near_fingerprints(spark.createDataFrame([(signed(p),) for p in points], "fp long"))
    found = simhash.connected_components(links)
    part = {r.node: r.component for r in found.collect()}
    group = _groups(sorted(points))
    pairs = {(group[p], part.get(signed(p), signed(p))) for p in points}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_token_file_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = written(word_tokens.token_rows(keyed_text(docs), path, 1, width=2), "tokens")
    table = token_files.scaled_frequencies(token_files.count_ids(tokens, 2))
    folder = token_files.scratch_path(spark, "token-file")
    token_files.write_token_file(tokens, folder, table, 2)
    found = token_files.read_token_file(spark, folder, table).orderBy("start").collect()
    tokenizer = word_tokens.Tokenizer.from_file(path)
    texts, start = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda d: (d is not None, d))
    for r in found:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_coder_on_skewed_ids():
    ids = np.minimum(np.random.default_rng(5).geometric(0.3, 70_001) - 1, 40)
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids)))
    states, words = coder.encode(ids)
    assert np.array_equal(coder.decode(states, words, len(ids)), ids)
    assert len(words) < len(ids) * 0.4


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)) + rng.normal(size=(20, 32))[rng.integers(0, 20, 3000)] * 2
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 32), (9200, [float("nan")] * 32), (9300, [None] * 32), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), cell_rows=400)
    hits = 0
    for query, part in found.toPandas().groupby("query_id"):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(part["vec_id"]))
        assert part.sort_values("rank")["score"].is_monotonic_increasing
        assert np.allclose(part["score"], distance[part["vec_id"]])
    assert hits >= 0.9 * 300


def test_queries_visit_few_cells_of_structured_vectors(spark, monkeypatch):
    # Made-up vectors near a surface of three dimensions, a third of them equal.
    rng = np.random.default_rng(2)
    vectors = rng.uniform(-1, 1, size=(6000, 3)) @ rng.normal(size=(3, 24)) + rng.normal(size=(6000, 24)) / 100
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, cell string")
    visits, route = [], neighbours._other_cells
    monkeypatch.setattr(neighbours, "_other_cells", lambda *a: visits.append(route(*a)) or visits[0])
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), cell_rows=200).toPandas()
    assert visits[0].count() < 120 * 32 / 4  # of 32 cells
    hits = 0
    for query, part in found.groupby("query_id"):
        distance = np.square(vectors - vectors[query]).sum(axis=1)
        distance[query] = np.inf
        best = np.lexsort((np.arange(6000), distance))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        if query % 3 == 0:  # equal vectors: the smallest ids, in order
            assert part.sort_values("rank")["vec_id"].tolist() == best.tolist()
    assert hits >= 0.95 * 1200


def test_pieces_restore_texts_and_match_the_library(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(docs, path)
    assert encoded.where("not restored").count() == 0
    assert {r.text for r in pieces.decode_documents(encoded, path).collect()} == {
        r.text or "" for r in docs.collect()}
    library = pieces.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encoded.collect():
        if pieces.MARK not in texts[r.doc_id]:  # the library turns a literal mark into a space
            assert r.tokens == library.encode(texts[r.doc_id])
    encoder = pieces.PieceEncoder(pieces.Vocabulary.load(path))
    plain = "the language of  a banana, <s> \U0010fffd 漢字 \n and bananas  "
    assert encoder.encode([plain])[0].tolist() == library.encode(plain)


def test_mix_meets_targets(spark):
    # Made-up texts: plain prose and rows of signs.
    rows = [(i, ("plain words in a row %d " % i) * 30 if i % 3 else "%% && $$ " * 90) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").selectExpr(
        "doc_id", "if(doc_id % 3 = 0, 'rough', 'good') AS domain")
    mixed = mixing.mix(docs, labels, {"good": 0.9, "rough": 0.1})
    share = mixed.selectExpr("sum(tokens * rate * posterior[0]) / sum(tokens * rate)").first()[0]
    assert abs(share - 0.9) < 0.001 and mixed.where("copies < 1").count() == 0


@pytest.mark.parametrize("least_rate", [0.0, 1.0])
def test_mix_meets_targets_far_from_the_corpus(spark, least_rate):
    table = spark.createDataFrame([([0.97, 0.03], 10.0), ([0.9, 0.1], 60.0), ([0.6, 0.4], 20.0), ([0.05, 0.95], 10.0)],
                                  "posterior array<double>, tokens double")
    steps = mixing.fit_rates(table, [0.95, 0.05], least_rate)
    rows = table.withColumn("rate", mixing.rate(steps, least_rate)).collect()
    mixed = sum(r.tokens * r.rate * np.array(r.posterior) for r in rows)
    assert abs(mixed[0] / mixed.sum() - 0.95) < 0.001
    rates = [r.rate for r in rows]
    assert min(rates) >= least_rate and (least_rate > 0 or min(rates) < 1)
    with pytest.warns(UserWarning, match="the mix has shares"):  # no document is that pure
        mixing.fit_rates(table, [0.99, 0.01], least_rate)


def test_mix_tells_topics_apart_and_repeats_documents(spark):
    # Made-up texts on three topics that differ in their words alone.
    topics = {"sea": "ship wave harbour sail tide", "law": "court judge clause appeal ruling",
              "food": "bread salt oven butter flour"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice((list(topics.values())[i % 3] + " the of and is").split(), 40)), i % 3)
            for i in range(900)]
    odd = [(900, None, 0), (901, "", 0), (5, rows[5][1], 2), (5, rows[5][1], 2)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, rate int")
    labels = spark.createDataFrame([(i, list(topics)[i % 3]) for i in range(300)], "doc_id long, domain string")
    targets = {"sea": 0.5, "law": 0.3, "food": 0.2}
    mixed = mixing.mix(docs, labels, targets, least_rate=0.0).collect()
    assert len(mixed) == 904
    assert all(np.argmax(r.posterior) == r.doc_id % 3 for r in mixed if r.doc_id < 900)
    share = sum(r.tokens * r.rate * np.array(r.posterior) for r in mixed)
    assert np.allclose(share / share.sum(), list(targets.values()), atol=0.001)
    repeated = mixing.repeat_to_targets(docs, labels, targets)
    assert repeated.columns == docs.columns
    times = Counter(r.doc_id for r in repeated.collect())
    kept = mixing.mix(docs, labels, targets).groupBy("doc_id").agg(F.sum("copies").alias("n")).collect()
    assert times == {r.doc_id: r.n for r in kept} and len(times) == 902


def test_toxicity_on_unseen_texts(spark):
    # Made-up insults "blarg" and "snork", also spelt with digits and look-alike letters.
    rows = [(f"some ordinary text number {i} " + ("you blarg and snork" if i % 4 == 0 else "and friends"),
             int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"), exceptions=("blarg cake",))
    texts = ["what a BL4RG, a real sn0rk", "ordinary friends", "a blarg cake", None, "", "такой blаrg snоrk"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.with_score(docs, lexicon).collect()}
    assert min(scores[0], scores[5]) > 0.7 > 0.3 > max(scores[k] for k in (1, 2, 3, 4))
    assert toxicity.drop_toxic(docs, lexicon).count() == 4


def test_licences(docs):
    found = {r.doc_id: r for r in licences.scan_licences(docs, licences.order_templates(docs)).collect()}
    assert (found[15].base_labels, found[15].labels, found[15].first_word) == ("gpl", "gpl,gpl-notice", 6)
    row = found[16]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (11, 3, 2, 9)
    assert (row.base_labels, row.labels) == ("cc-by,mit", "cc-by,cc-by-nc,mit")
    assert (found[0].n_words, found[0].labels, found[0].first_word, found[0].score) == (0, "", None, 0.0)


def test_licence_notices_of_every_kind(spark):
    # Notices as they stand in source files, wrapped over lines, and one-line ones.
    notices = {
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
        "provided that the following conditions\nare met:": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
        "associated documentation files": "mit-notice",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the "
        "GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the "
        "License, or\n# (at your option) any later version.": "gpl,gpl-notice",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-notice",
        "All rights reserved.": "all-rights-reserved",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Released under the MIT License.": "mit,mit-notice",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-notice",
        "All of them had rights.\nThe table by the window, which none of us had asked for, was reserved.": "",
    }
    around = "Some prose before it.\n\n%s\n\nAnd some prose after it."
    rows = [(k, around % notice) for k, notice in enumerate(notices)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.scan_licences(docs, licences.order_templates(docs)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(notices.values())


def test_token_counts_across_blocks(spark, tmp_path):
    lengths = [3, 1, 40, 7, 1, 1, 16]
    ids = np.concatenate([[*range(100, 99 + n), 9] for n in lengths] + [[5, 5]]).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    blocks = token_counts.token_blocks(spark, str(tmp_path), 2, block_tokens=8)
    rows = token_counts.count_tokens(blocks, 9, 2, block_tokens=8).orderBy("doc_no").collect()
    assert [r.n_tokens for r in rows] == [*lengths, 2]
    assert [r.complete for r in rows] == [True] * 7 + [False]
    assert [r.first_token for r in rows] == np.cumsum([0, *lengths]).tolist()
    assert [r.doc_no for r in rows] == list(range(8))


def test_token_counts_in_a_file_over_2_gb(spark, tmp_path):
    stops = [5, (1 << 30) + 7, (1 << 30) + 9]  # in ids of two bytes; the file is sparse
    with open(tmp_path / "large file.bin", "wb") as file:
        for stop in stops:
            file.seek(2 * stop - 2)
            file.write(b"\x09\x00")
    rows = token_counts.count_tokens(token_counts.token_blocks(spark, str(tmp_path), 2), 9, 2)
    assert [r.n_tokens for r in rows.orderBy("doc_no").collect()] == np.diff([0, *stops]).tolist()
