"""The corpus pipeline on the sample documents: every stage's decision takes effect."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r["doc_id"] for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns, name
        counts.append(docs.count())
        if name == "quality":
            assert len(good - {r["doc_id"] for r in docs.collect()}) <= 0.02 * len(good)
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    if os.environ.get("TOKENIZER_DIR"):
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_columns_survive_and_leaks_without_id_go(spark, tmp_path):
    """Made-up documents whose extra columns have names that the stages use themselves."""
    item = " ".join(f"question{i}" for i in range(30))
    clean = [(i, "\n".join(f"text {i} line {j} with a few words of its own" for j in range(6)), i) for i in range(12)]
    rows = [*clean, clean[0], (None, f"before {item} after", 77), (50, f"{item} again", 78), (None, None, 79), (60, clean[3][1], 80)]
    clashing = ["_gone", "_text_key", "text_key", "kept", "aside", "n_lines", "expected_grade", "a.b c"]
    docs = spark.createDataFrame([(*r[:2], *[r[2]] * len(clashing)) for r in rows], ["doc_id", "text", *clashing])
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", *clashing], name
    left = docs.collect()
    assert all(len(set(row[2:])) == 1 for row in left)
    assert {row[2] for row in left} - {79} == set(range(12)) and len([row for row in left if row["doc_id"] == 0]) == 1
