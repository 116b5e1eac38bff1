"""Lexical search, fingerprints and whitening on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from offerlens.llm import fingerprints, search, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def texts(n: int) -> list:
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdeü3", k=r.choice([1, 2, 4]))) for _ in range(300)]
    made = [" ".join(r.choices(vocabulary[: r.choice([20, 300])], k=r.choice([1, 8, 60]))) for _ in range(n)]
    return [*made, made[0], made[0].upper(), "", None, "?!", "Ünï-3x ünï", " ".join(r.choices(vocabulary, k=30_000))]


def brute_force(docs: list, items: list) -> list:
    counts = [(i, collections.Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(total, 1)
            asked = [t for t in TERM.findall((text or "").translate(LOWER)) if t in c]
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked)
            if s > 0 and i is not None:
                scored.append((-s, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:10])]
    return out


@pytest.mark.parametrize("leaf, block, at_once", [(64, 16_384, 2_000), (2, 50, 4)])
def test_search_equals_scoring_every_document(spark, monkeypatch, leaf, block, at_once):
    monkeypatch.setattr(search, "LEAF", leaf)
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", at_once)
    docs = [*enumerate(texts(400)), (None, "ab3 ü")]
    r = random.Random(6)
    items = [(f"q{i}", " ".join(r.choices(docs[i * 7][1].split(), k=12))) for i in range(12)]
    items += [("shout", "ÜNÏ 3X"), ("none", "zzzzzz"), ("null", None), ("", "")]
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score long, item long")
    asked = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    got = [tuple(row) for row in search.rank_documents(table, asked).collect()]
    assert sorted(got) == sorted(brute_force(docs, items))


def test_search_without_documents_or_items(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    asked = spark.createDataFrame([(1, "word")], items.schema)
    assert search.rank_documents(docs, asked).count() == 0
    assert search.rank_documents(docs, items).count() == 0


def test_a_bound_is_never_below_a_score():
    r = np.random.default_rng(3)
    dense = r.integers(0, 10**9, (300, 40)) * (r.random((300, 40)) < 0.2)
    dense[:, 0] = 1
    doc, term = np.nonzero(dense)
    tree = search.BallTree(np.arange(300), np.searchsorted(doc, np.arange(301)), term, dense[doc, term], 40)
    question = r.integers(0, 3, 40)
    terms = np.flatnonzero(question)
    for level in range(tree.depth + 1):
        cuts = (np.arange(2**level + 1) * 300) >> level
        bounds = tree.bounds(level, np.arange(2**level), terms, question[terms].astype(float))
        for node, bound in enumerate(bounds):
            assert (dense[tree.ids[cuts[node] : cuts[node + 1]]] @ question).max() <= bound


def test_edited_texts_and_fingerprints(spark):
    docs = [(i * 3, t) for i, t in enumerate(texts(60))] + [(500, "Ä. b\n\nc! d? e。f\x1e. \x1e"), (501, "x" * 9), (900, "x" * 9)]
    table = spark.createDataFrame([(i, t, 1, 1) for i, t in [*docs, (None, "left out")]], "doc_id long, text string, range int, row int")
    got = {row["doc_id"]: row for row in fingerprints.edit_halfway(table).collect()}
    assert len(got) == len(docs)
    order = sorted(((i, t or "") for i, t in docs), reverse=True)
    prints = collections.defaultdict(set)
    for (i, text), (after, following) in zip(order, order[1:] + order[:1]):
        half, row = len(text) // 2, got[i]
        edited = text[: len(text) - half] + following[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert (row["near_next"] == 1) == (row["fingerprint"] == got[after]["fingerprint"])
        prints[text].add(row["fingerprint"])
        prints[edited].add(row["edited_fingerprint"])
    assert all(len(p) == 1 for p in prints.values())
    assert len(set.union(*prints.values())) == len(prints)


def test_fingerprints_of_one_document_and_of_none(spark):
    one = spark.createDataFrame([(7, "abc. def")], "doc_id long, text string")
    row = fingerprints.edit_halfway(one).first()
    assert row["edited_sha256"] == hashlib.sha256(b"abc.abc.").hexdigest() and row["near_next"] == 1
    assert fingerprints.edit_halfway(one.where("doc_id = 0")).count() == 0


def test_paragraphs_can_move_join_and_leave(spark):
    a, b = "First line.\nSecond one. With more.", "Third line\nFourth"
    rows = [("a", a), ("b", b), ("ab", f"{a}\n{b}"), ("ba", f"{b}\n{a}"), ("other", "First line. Second one. With more.")]
    table = spark.createDataFrame(rows, "name string, text string")
    made = {row["name"]: row["numbers"] for row in fingerprints.fingerprint(table, ["name"]).collect()}
    assert made["ab"] == made["ba"] and made["a"] != made["other"]
    # Every text ends with an empty paragraph, which a joined text holds once.
    empty = {row["numbers"][0] for row in fingerprints.fingerprint(table.selectExpr("name", "'' as text"), ["name"]).collect()}
    assert empty == {2}
    pairs = spark.createDataFrame([(made["a"], made["b"], made["ab"])], "a array<long>, b array<long>, ab array<long>")
    joined = fingerprints.combine(fingerprints.combine(pairs.a, pairs.b), pairs.b, -1)
    assert pairs.select(joined.alias("x")).first()["x"] == made["a"]


def test_likeness_follows_shared_paragraphs(spark):
    r = random.Random(2)
    lines = ["".join(r.choices("abcdef ", k=20)) for _ in range(80)]
    table = spark.createDataFrame([(i, "\n".join(lines[i : i + 40])) for i in (0, 4, 20, 40)], "id long, text string")
    made = {row["id"]: row["numbers"] for row in fingerprints.fingerprint(table, ["id"]).collect()}
    pairs = spark.createDataFrame([(i, made[0], made[i]) for i in (0, 4, 20, 40)], "id long, a array<long>, b array<long>")
    got = {row["id"]: row["near"] for row in pairs.select("id", fingerprints.likeness(pairs.a, pairs.b).alias("near")).collect()}
    assert got[0] == 1 and abs(got[4] - 0.9) < 0.1 and abs(got[20] - 0.5) < 0.25 and got[40] < 0.3


def test_slicing_finds_the_leading_eigenvalues():
    r = np.random.default_rng(0)
    for case in range(200):
        d = int(r.integers(1, 20)) if case else 300
        turn, values = np.linalg.qr(r.normal(size=(d, d)))[0], np.abs(r.normal(size=d)) * 10.0 ** r.integers(-3, 4)
        if case % 3 == 1:  # equal, vanishing and whole eigenvalues
            values[: d // 2] = values[0]
        if case % 5 == 1:
            values[d // 2 :] = 0
        if case % 7 == 1:
            turn, values = np.eye(d), np.round(values)
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, shift = np.sort(values)[::-1], values.max() * r.random()
        assert whitening.count_above(matrix, shift) == (values > shift).sum()
        got, axes = whitening.leading_directions(matrix, 4)
        want = values[:4][values[:4] > 1e-9 * values[0]]
        assert np.allclose(got, want, rtol=1e-10) and np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-12)
        assert np.allclose(matrix @ axes, axes * got, atol=1e-10 * values[0])


def test_whitening_equals_numpy(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(size=(200, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [None] * 6, [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame([*rows, rows[3], *[(900 + i, v, 0) for i, v in enumerate(odd)], (None, rows[4][1], 0)], "vec_id long, embedding array<double>, n int")
    got = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 4 * 202 and got["identity_error"].max() < 1e-12
    x = np.floor(256 * vectors).astype(int)
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1][:, :4]
    want = (x - sums / n) @ axes / np.sqrt(values[:4])
    first = got.dropna(subset="vec_id").drop_duplicates(["vec_id", "component"])
    whitened = first["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(want, whitened * np.sign((want * whitened).sum(0)), atol=1e-9)
    assert first["deviation"].tolist()[::4] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(first["explained"].to_numpy()[:4], values[:4] / values.sum()) and set(got["n"]) == {n}


def test_whitening_without_spread(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0 and whitening.whiten(table.where("vec_id = 3")).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], table.schema)
    assert [abs(row["whitened"]) for row in whitening.whiten(line).collect()] == [1.0, 1.0]
