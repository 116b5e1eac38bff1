"""Text operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import decontamination, languages, lines, near_copies, packing, passages, quality, rans, texts, tokens, toxicity, vectors

SCHEMA = "doc_id long, text string, lang string, _key string, n_words long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    """Made-up words; a few are frequent, most are rare."""
    r = random.Random(seed)
    return ["".join(r.choices("aeinorst", k=r.choice([2, 3, 5, 9]))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    a, b = prose(1, 400), prose(2, 300)
    near = a.copy()
    near[200] = "changed"
    texts = [
        " ".join(a),
        " ".join(near),
        " ".join(a),
        " ".join(b[:100]) + "\n" + " ".join(a[100:170]) + "\t " + " ".join(b[100:]),
        "\n".join([" ".join(b[i : i + 10]) for i in range(0, 60, 10)] + ["", "ab", "ab", "ab"]),
        "\n".join(" ".join(b[i : i + 10]) for i in range(20, 50, 10)),
        "", "   \n ", None, "one", " wide　 space  x", "Größe <|endoftext|> 123 don't",
        " ".join(prose(3, 9000)),
    ]
    table = [(i, t, "xx", "clash", 7) for i, t in enumerate(texts)]
    return table + [table[0], (None, texts[0], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_passages_equal_a_plain_search(docs, rows):
    split = [(2**63 if r[0] is None else r[0], r[0], WORD.findall(r[1] or "")) for r in rows]
    first: dict = {}
    for order, _, w in split:
        for k in range(len(w) - 49):
            first[tuple(w[k : k + 50])] = min(order, first.get(tuple(w[k : k + 50]), order))
    want = collections.Counter()
    for order, doc_id, w in split:
        gone = {i for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < order for i in range(k, k + 50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert collections.Counter(map(tuple, passages.remove_repeats(docs).collect())) == want
    texts = {r["doc_id"]: r["kept_text"] for r in passages.remove_repeats(docs, keep_text=True).collect()}
    assert texts[2] == "" and "one" == texts[9]


def test_lines_lose_later_copies_of_long_runs_only(docs):
    got = {r["doc_id"]: r for r in lines.delete_repeated_lines(docs).collect() if r["doc_id"] is not None}
    assert got[5]["text"] == "" and got[5]["n_removed"] == 3
    assert got[4]["n_removed"] == 0 and got[4]["text"].endswith("\n\nab\nab\nab")
    assert got[8]["text"] is None and got[5]["_key"] == "clash" and got[5]["n_words"] == 7


def test_lines_without_words_do_not_hide_a_repeated_menu(spark):
    menu = "\r\n\r\n\r\n".join(["home", "news", "shop", "jobs", "help", "press", "terms", "login"])
    table = spark.createDataFrame([(1, menu), (2, menu), (3, "own\n" + menu)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lines.delete_repeated_lines(table).collect()}
    assert [got[i]["n_removed"] for i in (1, 2, 3)] == [0, 22, 22]
    assert got[2]["text"] == "" and got[3]["text"] == "own"


def test_near_copies_follow_exact_similarity(docs):
    got = collections.defaultdict(set)
    for r in near_copies.group_near_copies(docs).collect():
        got[r["doc_id"]].add((r["component_id"], r["kept"]))
    assert got[0] == {(0, True)} and got[1] == got[2] == {(0, False)}
    assert all(got[i] == {(i, True)} for i in range(3, 13)) and got[None] == {(None, True)}


def test_signatures_estimate_weighted_similarity():
    a = np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    text = np.repeat([0, 1], 900)
    s = near_copies.signatures(np.concatenate([a[:900], a[100:]]), text, 2)
    assert abs((s[0] == s[1]).mean() - 0.8) < 0.12


def test_every_text_of_a_large_batch_has_its_own_signature():
    short = [" ".join(prose(i, 30)) for i in range(10_000)]
    short[-1], short[-2] = short[0] + " end", short[-3] + " end"
    got = near_copies.bands(*texts.buffer(pa.array(short)))
    assert (got[0] == got[-1]).any() and (got[-3] == got[-2]).any()
    assert not (got[-3] == got[-1]).any() and not (got[5000] == got[-3]).any()
    for i in (0, 5000, 9999):
        assert (near_copies.bands(*texts.buffer(pa.array(short[i : i + 1])))[0] == got[i]).all()


def test_replaced_words_do_not_hide_a_leak(spark, docs):
    item = prose(1, 400)[50:90]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    more = spark.createDataFrame([(50, "x y " + " ".join(changed) + " z"), (51, " ".join(item[:12]) + " " + " ".join(prose(8, 50)))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short"), (1, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_leaks(docs.select("doc_id", "text").union(more), items).collect()}
    assert set(got) == {0, 1, 2, 50, None}
    assert (got[50]["first_word"], got[50]["n_words"], got[50]["n_equal"]) == (2, 40, 35)


def test_parts_of_an_item_are_leaks(spark):
    item, short, other = prose(21, 59), prose(22, 20), prose(23, 80)
    table = [
        (1, other[:30] + item[:29] + other[30:]),
        (2, other[:30] + item[:30] + ["more"] + item[30:]),
        (3, other[:30] + [w if i % 4 else "other" for i, w in enumerate(item)]),
        (4, other[:30] + short[:10] + ["more"] + short[10:] + other[30:]),
        (5, item[45:] + other),
        (6, other[:30] + item[20:32] + other[30:]),
        (7, other),
    ]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in table], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 1)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_and_packing_keep_every_id(spark, docs, rows, name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = tokens.load_vocabulary(name)
    model = tokens.Encoder(vocabulary).model
    ids = sorted(((-1 if r[0] is None else r[0]), model.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    got = rans.read_token_files(spark, rans.write_token_files(docs, vocabulary, 2)).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in got) == ids
    start = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == start and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]
    pieces = packing.pack_documents(docs, vocabulary, end_id=2, size=64, keep_ids=True).collect()
    assert sum(r["length"] for r in pieces) == start
    places = collections.defaultdict(list)
    for r in pieces:
        assert len(r["ids"]) == r["length"] <= 64
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= -(-start // 64) + 2


def test_damaged_token_files_are_refused(spark, docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = rans.write_token_files(docs, tokens.load_vocabulary("word_bpe_49k.json"), 2)
    spark.read.parquet(path).selectExpr("* except (first_token)", "first_token + 1 as first_token").write.parquet(path + "-damaged")
    with pytest.raises(Exception, match="damaged"):
        rans.read_token_files(spark, path + "-damaged").collect()


def test_long_shards_get_several_frequency_tables(spark, docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary, setting = tokens.load_vocabulary("word_bpe_49k.json"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    one = rans.read_token_files(spark, rans.write_token_files(docs.coalesce(1), vocabulary, 2)).orderBy("start").collect()
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        path = rans.write_token_files(docs.coalesce(1), vocabulary, 2, table_tokens=1)
        several = rans.read_token_files(spark, path).orderBy("start").collect()
    finally:
        spark.conf.set(setting, usual)
    assert spark.read.parquet(path).groupBy("shard").count().where("count > 1").count()
    assert [(r["start"], r["ids"]) for r in several] == [(r["start"], r["ids"]) for r in one]


@pytest.mark.parametrize("n", [1, 63, 5000, 300_000])
def test_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.2, n) % 49_000).astype(np.int32)
    symbols, share = rans.frequencies(ids)
    assert share.sum() == 1 << rans.SCALE and share.min() >= 1
    assert (rans.decode(n, *rans.encode(ids, symbols, share), symbols, share) == ids).all()


def test_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.normal(size=(40, 64)), 5, 0)
    x = (centres + 0.1 * rng.normal(size=centres.shape)).round(3)
    x[7] = x[8]
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] * 64, [1.0, 2.0], []]
    table = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(500 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vectors.group_vectors(spark.createDataFrame(table + table[:1], "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (u @ u.T >= 0.95).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert all(got[500 + i]["n_links"] == 0 and got[500 + i]["kept"] for i in range(len(odd)))


def test_vectors_of_every_length_are_compared(spark):
    table = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.01]), (3, [1.0, 2.0]), (4, [1.0, 2.01]), (5, [1.0, 2.0]), (6, [3.0, -1.0, 0.0]), (7, [1.0])]
    got = vectors.group_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7)}


@pytest.mark.parametrize("n", [2_000, 10_000_000, 100_000_000])
def test_near_vectors_meet_in_tables_of_any_size(n):
    rng = np.random.default_rng(n)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    x, y = unit(rng.normal(size=(4000, 64))), rng.normal(size=(4000, 64))
    y = 0.95 * x + (1 - 0.95**2) ** 0.5 * unit(y - (x * y).sum(1, keepdims=True) * x)
    words, masks = vectors.tables_for(n, 0.95)
    learned = [vectors.learn_rotation(x, seed=w) for w in range(words[-1] + 1)]
    a, b = (vectors.code_words(v, learned[0][0], [p for _, p in learned]) for v in (x, y))
    assert (((a ^ b)[:, words] & masks) == 0).any(1).mean() > 0.985


def test_grades_keep_their_order():
    r = random.Random(1)
    sample, labels = [], []
    for i in range(600):
        y = i % 3
        sample.append(" ".join(r.choices(["good"] * y + ["bad"] * (2 - y), k=40)))
        labels.append(y)
    model = quality.fit(sample[:400], np.array(labels[:400]))
    place = np.array([quality.means(model.weights[quality.slots(np.frombuffer(t.encode(), np.uint8))], np.array([0, len(t)]))[0] for t in sample[400:]])
    tails = model.tails(place)
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(tails, axis=1) <= 0).all()
    assert (np.rint(tails.sum(1)) == labels[400:]).mean() > 0.95


def test_models_score_every_row(spark, docs, rows):
    model = quality.OrdinalModel(np.ones(quality.SLOTS, np.float32), np.array([0.5]), np.array([0, 1]))
    got = quality.grade(docs, model)
    assert got.count() == len(rows) and got.where("expected_grade is null or kept is null").count() == 0
    assert got.columns[: len(docs.columns)] == docs.columns
    toxic = toxicity.ToxicityModel([], np.zeros(0, np.int64))
    assert toxicity.score_toxicity(docs, toxic).where("score = 0 and predicted = 0").count() == len(rows)


def test_toxic_words_are_learned_and_found_anywhere():
    """The marked word stands for an insult; all texts are made up."""
    r, sample = random.Random(2), []
    for i in range(600):
        words = prose(100 + i, 120)
        if i // 2 % 4 == 0:
            words[r.randrange(120)] = "zzgrumpf" + r.choice(["", "er", "s"])
        sample.append(" ".join(words))
    toxic = np.array([i // 2 % 4 == 0 for i in range(600)], np.int64)
    model = toxicity.ToxicityModel(sample[:400], toxic[:400])
    assert ((model.score(pa.array(sample[400:] + [None, ""]))[:200] >= 0.5) == toxic[400:]).mean() > 0.95


def test_gradient_of_the_network_is_right():
    rng = np.random.default_rng(0)
    net = toxicity.Network(inputs=3, hidden=4)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, y = rng.normal(size=(5, 6, 3)), rng.integers(0, 2, 6)
    loss = lambda: np.mean(np.logaddexp(0, net.forward(x)) - y * net.forward(x))
    for name, g in net.gradient(x, y).items():
        at = tuple(rng.integers(0, n) for n in g.shape)
        before = net.p[name][at]
        net.p[name][at] = before + 1e-3
        up = loss()
        net.p[name][at] = before - 1e-3
        down = loss()
        net.p[name][at] = before
        assert abs((up - down) / 2e-3 - g[at]) < 1e-4


def test_languages_are_told_apart(spark, docs):
    letters = {"aa": "abcde", "bb": "cdefg"}
    r = random.Random(3)
    made = [(i, " ".join("".join(r.choices(letters[k], k=5)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    models = languages.fit_languages(table.where("doc_id < 80"))
    got = {x["doc_id"]: x["lang_pred"] for x in languages.identify(table, models).collect()}
    assert all(got[i] == k for i, _, k in made)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 - ?"), (4, "привет " * 20)], "doc_id long, text string")
    rest = {x["doc_id"]: x for x in languages.identify(odd, models).collect()}
    assert [rest[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and not rest[4]["accepted"]


def test_language_models_keep_rare_letter_runs(spark):
    text = "".join(chr(0x4E00 + c) for c in np.random.default_rng(4).integers(0, 4096, 250_000))
    model = languages.fit_languages(spark.createDataFrame([(text, "zz")], "text string, lang string"))["zz"]
    assert len(model.runs[-1][0]) == len(np.unique(languages.letter_runs(pa.array([text]))[0])) > 240_000


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    vecs = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for out in (passages.remove_repeats(none), lines.delete_repeated_lines(none), near_copies.group_near_copies(none), decontamination.find_leaks(none, items), vectors.group_vectors(vecs), languages.identify(none, languages.fit_languages(none))):
        assert out.count() == 0
    if os.environ.get("TOKENIZER_DIR"):
        vocabulary = tokens.load_vocabulary("word_bpe_49k.json")
        assert packing.pack_documents(none, vocabulary).count() == 0
        assert rans.read_token_files(spark, rans.write_token_files(none, vocabulary, 2)).count() == 0
