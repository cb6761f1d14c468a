"""The training-text operators against brute force on small tables.

All texts, addresses and card numbers here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfolio.llm import (
    fingerprints, language_model, licenses, mixing, neighbours, pieces, privacy, quality, repeats, similar,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, own string, found string, hash int"


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + "." if rng.random() < 0.15 else w for w in words)


def odd_texts() -> list[str | None]:
    """Nulls, blanks, copies, near copies, a shared passage, one repeated letter, a long text, and personal data."""
    rng = random.Random(3)
    base, passage = prose(rng, 300), prose(rng, 90)
    edited = base.split()
    edited[5] = "changed"
    return [None, "", "  \n", "one", "two words", base, base, " ".join(edited), prose(rng, 40) + " " + passage, passage + " " + prose(rng, 60),
            "a" * 1500, "é▁ \t\r\n\x0b ", prose(rng, 9000), "Released under the MIT License.\nCC BY-NC 4.0",
            "mail a.b@c.example.com or 10.0.0.256, 10.0.0.25 and 4111 1111 1111 1111, +1 (555) 123-4567 !", "x@y.z+w@v.u",
            "BUY!! NOW!! " * 40, "word " * 200, *(prose(rng, rng.randint(1, 120)) for _ in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, None if t is None else len(t), "x", None, 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def rows_by_id(df) -> dict:
    found = {r.doc_id: r for r in df.collect()}
    return found


def shingles(text: str) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) if len(words) > 4 else frozenset([tuple(words)] if words else [])


def test_repeated_passages_match_brute_force(docs, texts):
    length, counts = repeats.LENGTH, {}
    for text in texts.values():
        data = text.encode()
        for i in range(len(data) - length + 1):
            counts[data[i : i + length]] = counts.get(data[i : i + length], 0) + 1
    found = repeats.find_repeats(docs).select("doc_id", "n_bytes", "digest", "data", "runs").mapInArrow(
        repeats.cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    found = rows_by_id(found)
    for doc, text in texts.items():
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(found[doc]) == (doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_similar_documents_match_brute_force(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = rows_by_id(similar.group_similar(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_fingerprints_estimate_resemblance(docs, texts):
    found = rows_by_id(fingerprints.fingerprint_documents(docs, ranges=5))
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        half = len(texts[doc]) // 2
        edited = texts[doc][: len(texts[doc]) - half] + texts[after][:half]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(texts[doc]), shingles(edited)
        assert abs(found[doc].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    assert found[5].fingerprint == found[6].fingerprint


def test_licenses(docs, texts):
    found = rows_by_id(licenses.scan_licenses(docs))
    assert (found[13].n_words, found[13].n_base, found[13].first_word, found[13].last_word) == (10, 2, 1, 5)
    assert found[13].labels == "cc-by-nc,mit" and found[13].score == 1.0
    assert all(r.labels == "" and r.score == 0 for i, r in found.items() if i != 13) and len(found) == len(texts)


def test_wrapped_licenses(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated files",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy",
        "": " and some more words ".join(["released", "under", "the", "mit", "license"]),
    }
    docs = spark.createDataFrame([(i, "word " * 50 * i + t) for i, t in enumerate(notices.values())], "doc_id long, text string")
    found = rows_by_id(licenses.scan_licenses(docs))
    assert [found[i].labels for i in range(4)] == list(notices)


def test_personal_data(docs):
    spans = privacy.with_spans(docs).select("doc_id", privacy.listed(privacy.F.col("exact")).alias("exact"))
    found = {r.doc_id: r.exact for r in spans.collect()}
    assert found[14] == "email:5:22,ip:38:47,card:52:71,phone:73:90"
    assert found[15] == "email:0:5,email:5:11" and found[0] == ""
    redacted = rows_by_id(privacy.redact(docs))
    assert redacted[14].text == "mail [EMAIL] or 10.0.0.256, [IP] and [CARD], [PHONE] !"
    assert redacted[14].n_chars == len(redacted[14].text) and redacted[0].text is None


def test_proposals_depend_on_their_own_text_only(spark):
    # Addresses made up for the test.
    cases = ["host 10 .0 .0 .1 is down", "host 10.0.0.1 is down", "ask jane [at] example [dot] org", "call 212-555-0142"]
    text = privacy.F.col("text")
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select(
        text.rlike(privacy.PROMISING).alias("tried"), privacy.proposals(text)["kind"].alias("kinds")).collect()
    assert [(r.tried, r.kinds) for r in rows] == [(True, [1]), (True, [1]), (True, [0]), (True, [3])]


def test_personal_data_in_loose_forms(spark):
    # Contact data and numbers made up for the test.
    cases = {
        "ask jane [at] example [dot] org today": "email:4:31", "ask jane(at)example.org today": "email:4:23",
        "host 10 .0 .0 .1 is down": "ip:5:16", "host 10[.]0[.]0[.]1 is down": "ip:5:19", "host 612 .0 .0 .1 is down": "",
        "paid by 4111.1111.1111.1111 now": "card:8:27", "paid by 4111.1111.1111.1112 now": "",
        "call (212) 555-0142 now": "phone:5:19", "call 212-555-0142 now": "phone:5:17", "pay 12345.6789 now": "",
        "two @ 2.50 each": "", "meet @ noon. Then go": "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.text: r.spans for r in privacy.with_spans(docs).select("text", privacy.listed(privacy.F.col("spans")).alias("spans")).collect()}
    assert found == cases


def test_personal_data_is_learnt_from_every_document(spark, monkeypatch):
    seen, plain = [], privacy.TableStore.write
    monkeypatch.setattr(privacy.TableStore, "write", lambda store, df, name: seen.append(plain(store, df, name)) or seen[-1])
    # Numbers made up for the test.
    privacy.learn(spark.range(60_000).selectExpr("id AS doc_id", "'host 612 .0 .0 .1 is down' AS text"))
    assert seen[0].count() == 60_000
    assert seen[1].agg(privacy.F.sum("times")).first()[0] >= 60_000


def test_language_model_counts(docs, texts):
    words = {i: [*t.encode().lower().split(), None] for i, t in texts.items()}
    id_ = language_model.F.col("doc_id")
    found = rows_by_id(language_model.score_documents(docs, id_ % 7 == 2, id_ % 7 == 3))
    counts: dict = {}
    for i, ws in words.items():
        for w in ws if i % 7 != 2 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_mix_reaches_targets(docs, texts):
    found = rows_by_id(mixing.mix_documents(docs))
    assert all(r.taken <= 3 * r.size for r in found.values())
    targets, taken = {}, {}
    for r in found.values():
        source = r.doc_id % 4 if r.doc_id % 5 else None
        targets[source] = r.target
        taken[source] = taken.get(source, 0) + r.taken
    assert all(abs(taken[s] - targets[s]) <= 3 * mixing.BLOCK_WORDS for s in targets)
    drawn = mixing.draw_mix(docs).groupBy("doc_id").agg(mixing.F.sum(mixing.word_count()).alias("words"))
    assert {r.doc_id: r.words for r in drawn.collect()} == {i: r.taken for i, r in found.items() if r.taken}


def test_tiny_sources_reach_their_targets(spark):
    rows = [(0, "one", "a"), (1, "only three words", "b"), (2, "two words", "c"), (3, "and two", "c"), (4, "word " * 5000, "d"), (5, "", "e"), (6, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = rows_by_id(mixing.mix_documents(docs))
    assert {i: r.taken for i, r in found.items()} == {0: 3, 1: 9, 2: 6, 3: 6, 4: 4984, 5: 0, 6: 0}
    assert all(r.target == r.taken for i, r in found.items() if i not in (2, 3)) and found[2].target == 12


def test_null_and_repeated_ids(spark):
    rng = random.Random(3)
    first, *others = (prose(rng, 60) for _ in range(5))
    rows = [(1, first), (2, first), (2, others[0]), (3, others[1]), (3, others[1]), (None, others[2]), (None, others[3]), (None, first)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = [(r.doc_id, r.text) for r in similar.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (2, others[0]), (3, others[1]), (None, others[2]), (None, others[3])], key=str)
    drawn = mixing.draw_mix(docs)
    assert abs(drawn.agg(mixing.F.sum(mixing.word_count())).first()[0] - 60 * len(rows)) <= 3 * mixing.BLOCK_WORDS
    assert drawn.where("doc_id is null").count() >= 2


def test_apportionment_follows_quotients():
    assert mixing.sainte_lague([53.0, 24.0, 23.0], 7, [99] * 3) == [3, 2, 2]
    assert mixing.capped_targets([10, 100, 100], [1, 1, 1]) == [30.0, 90.0, 90.0]


def test_pieces_decode_to_the_text(docs, texts):
    found = rows_by_id(pieces.encode_documents(docs))
    assert len(found) == len(texts) and all(r.round_trip for r in found.values())


def test_streaming_search_finds_the_best_path():
    vocabulary = pieces.Vocabulary(pieces.model_path())
    rng = random.Random(1)
    for _ in range(40):
        text = "".join(rng.choices("theingaé", k=rng.randint(1, 200)))
        best = [0.0] + [-1e9] * len(text)
        score = {i: s for i, s in vocabulary.pieces.values()}
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - vocabulary.longest), end):
                if text[start:end] in vocabulary.pieces:
                    best[end] = max(best[end], best[start] + vocabulary.pieces[text[start:end]][1])
        assert sum(score[i] for i in pieces.search(text, vocabulary)) == pytest.approx(best[-1])


def test_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:300] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=50).collect()
    unit = neighbours.unit(vectors.astype(float))
    hits = 0
    for query in range(0, 600, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -9
        truth = np.lexsort((np.arange(600), -cosine))[:5]
        hits += len({r.vec_id for r in found if r.query_id == query} & set(truth.tolist()))
    assert len(found) == 60 and hits >= 54


def test_neighbours_that_tie_come_by_id(spark):
    """Vectors of one direction but different lengths are equally near."""
    rng = np.random.default_rng(2)
    one, rest = rng.normal(size=8), rng.normal(size=(400, 8))
    vectors = {i: one * (1 + (i * 7) % 40) for i in range(40)} | {40 + i: v for i, v in enumerate(rest)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>").repartition(7)
    found = neighbours.nearest_neighbours(rows, every=20).where("query_id < 40").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, i) for i in range(1, 6)] + [(20, i) for i in range(5)]


@pytest.mark.parametrize("clustered", [False, True])
def test_neighbours_recall_over_many_blocks(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "BLOCK", 8)
    monkeypatch.setattr(neighbours, "PLACING", 0, raising=False)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    if clustered:
        vectors = np.repeat(vectors[:500], 6, axis=0) + 0.01 * vectors
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(rows, every=50).collect()}
    unit = neighbours.unit(vectors)
    hits = 0
    for query in range(0, 3000, 50):
        cosine = unit @ unit[query]
        cosine[query] = -9
        hits += sum((query, int(i)) in found for i in np.argsort(-cosine)[:5])
    assert len(found) == 300 and hits >= 270


def test_quality_agrees_with_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality.run_quality_scores(spark, tables).join(labels, "doc_id").collect()
    assert sum(r.keep == (r.quality == 1) for r in rows) >= 0.95 * len(rows)


def test_quality_is_learnt_from_every_document(spark, monkeypatch):
    # Texts made up for this test: every fourth one is junk.
    text = F.when(F.col("id") % 4 == 0, F.lit("#### $$$$ " * 6)).otherwise(F.lit("The old mill stands by the river. It turns slowly."))
    docs, seen = spark.range(24_000).select(F.col("id").alias("doc_id"), text.alias("text")), []
    fit = quality.fit_scorer
    monkeypatch.setattr(quality, "fit_scorer", lambda examples, known: seen.append(len(examples.collect())) or fit(examples, known))
    kept = quality.keep_sound(docs)
    assert kept.count() == 18_000 and seen == [24_000]


@pytest.mark.parametrize("run", [
    repeats.find_repeats, similar.group_similar, similar.keep_one_of_each, fingerprints.fingerprint_documents, licenses.scan_licenses, privacy.redact,
    mixing.mix_documents, pieces.encode_documents, quality.score_quality, quality.keep_sound,
    lambda d: language_model.score_documents(d, d.doc_id < 0, d.doc_id < 0)])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []
