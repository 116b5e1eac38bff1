"""Turns a table of raw documents into packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor costs
a stage's tasks and never the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.decontamination import find_leaks
from offerlens.llm.lines import delete_repeated_lines
from offerlens.llm.near_copies import group_near_copies
from offerlens.llm.packing import pack_documents
from offerlens.llm.quality import fit_quality, grade
from offerlens.llm.tokens import load_vocabulary
from offerlens.sources.storage import cut_lineage


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns but the text in one, so that no name clashes with what a stage adds."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", rest.alias("aside"))


def bring_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their own ``columns`` again; ``n_chars`` follows the text."""
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return docs.select(*[now.get(c, F.col(f"aside.`{c}`")).alias(c) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality model finds good enough."""
    model = fit_quality(docs.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return bring_back(grade(set_aside(docs), model).where("kept"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; documents of which nothing is left go."""
    left = delete_repeated_lines(set_aside(docs)).where("n_removed = 0 or n_removed < n_lines")
    return bring_back(left, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of each repeated row."""
    copies = group_near_copies(docs.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    single = set_aside(docs).join(copies, "doc_id", "left_anti").withColumn("text_key", F.xxhash64("text"))
    return bring_back(single.dropDuplicates(["doc_id", "text_key"]), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, those without a doc_id too: a leak is named by its text."""
    named = set_aside(docs).withColumn("text_key", F.xxhash64("text"))
    leaks = find_leaks(named.select(F.col("text_key").alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    clean = named.join(leaks.select(F.col("doc_id").alias("text_key")).distinct(), "text_key", "left_anti")
    return bring_back(clean, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs, load_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
