"""Ranks documents for a set of questions by weighted term overlap, exactly.

Documents are sparse vectors over the questions' terms; a score is the inner
product of a question and a document.  Every task gathers its documents in
blocks and builds a ball tree over each: a node knows the centre of its documents
and how far they reach from it.  A question walks the trees best-first and leaves
out every subtree whose bound is below its tenth best score so far.  Scores at the
leaves are whole numbers, so ranks do not depend on rounding or on partitioning.

The bound of a ball, ``q.c + |q| * r``, is loose when many terms matter, so terms
are dealt to a few subspaces and a node keeps one radius for each of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.sources.storage import cut_lineage

TOP, LEAF, BLOCK = 10, 64, 16_384
ITEMS_AT_ONCE = 2_000

_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of all texts, and the position where each text's terms start."""
    data, bounds = texts.buffer(column)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    starts, ends, first = texts.words(data, bounds, _BREAK)
    return texts.hash_spans(data, starts, ends), first


class BallTree:
    """A balanced tree over documents given as sparse rows of whole numbers.

    ``first`` marks where each document's entries begin in ``term`` and ``value``.
    Nodes of one level are equal runs of the documents' order, so the tree is that
    order plus each level's centres and radii.
    """

    def __init__(self, ids: np.ndarray, first: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int):
        n = len(ids)
        self.n_terms, self.depth, self.levels = n_terms, max(0, int(np.ceil(np.log2(n / LEAF)))), []
        doc, order, x = np.repeat(np.arange(n), np.diff(first)), np.arange(n), value.astype(np.float64)
        length, node = np.bincount(doc, x * x, n), np.empty(n, np.int64)
        for level in range(self.depth + 1):
            cuts = (np.arange(2**level + 1) * n) >> level
            size = np.diff(cuts)
            node[order] = np.repeat(np.arange(len(size)), size)
            keys = node[doc] * n_terms + term
            by_key = np.argsort(keys)
            begin = np.flatnonzero(np.append(True, np.diff(keys[by_key]) > 0))
            keys, at = keys[by_key[begin]], np.empty(len(doc), np.int64)
            at[by_key] = np.repeat(np.arange(len(keys)), np.diff(np.append(begin, len(doc))))
            owner = keys // n_terms
            centre = np.add.reduceat(x[by_key], begin) / size[owner]
            reach = np.maximum.reduceat(x[by_key], begin) - centre
            parts = np.bincount(owner, centre**2, len(size))[node] + length
            # Rounding may shorten a distance by far less than this share of its parts.
            gap = np.maximum(parts - 2 * np.bincount(doc, x * centre[at], n), 0) + 1e-10 * parts
            self.levels.append((keys, centre, reach, np.sqrt(np.maximum.reduceat(gap[order], cuts[:-1]))))
            if level < self.depth:  # halve every node along the direction of its farthest document
                rim = np.zeros(n, bool)
                rim[order[np.lexsort((-gap[order], node[order]))[cuts[:-1]]]] = True
                pivot, chosen = np.zeros(len(keys)), rim[doc]
                pivot[at[chosen]] = x[chosen]
                order = order[np.lexsort((np.bincount(doc, x * pivot[at], n)[order], node[order]))]
        size = np.diff(first)[order]
        entries = texts.ragged(first[order], size)
        self.ids, self.term, self.value = ids[order], term[entries], value[entries]
        self.first = np.concatenate([[0], np.cumsum(size)])

    def bounds(self, level: int, nodes: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What no document of each node can exceed: the centre's score and the reach of the ball, or of each axis if less."""
        keys, centre, reach, radius = self.levels[level]
        wanted = nodes[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        q = np.where(keys[at] == wanted, times, 0.0)
        middle, axes = (q * centre[at]).sum(1), (q * reach[at]).sum(1)
        return (middle + np.minimum(axes, np.sqrt((times * times).sum()) * radius[nodes])) * (1 + 1e-9) + 1

    def search(self, question: np.ndarray, scores: np.ndarray, ids: np.ndarray, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The best documents for ``question`` from ``floor`` on, given the best ones found elsewhere."""
        terms = np.flatnonzero(question)
        times = question[terms].astype(np.float64)
        queue = [(-self.bounds(0, np.zeros(1, np.int64), terms, times)[0], 0, 0)]
        while queue:
            least = max(floor, scores[-1]) if len(scores) == TOP else floor
            bound, level, node = heapq.heappop(queue)
            if -bound < least:
                break
            if level < self.depth:
                for i, bound in enumerate(self.bounds(level + 1, np.array([2 * node, 2 * node + 1]), terms, times).tolist()):
                    if bound >= least:
                        heapq.heappush(queue, (-bound, level + 1, 2 * node + i))
                continue
            a, b = (i * len(self.ids) >> level for i in (node, node + 1))
            part = slice(self.first[a], self.first[b])
            found = np.add.reduceat(question[self.term[part]] * self.value[part], self.first[a:b] - self.first[a])
            good = np.flatnonzero(found >= least)
            if len(good):
                scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[a:b][good])
                best = np.lexsort((ids, -scores))[:TOP]
                scores, ids = scores[best], ids[best]
        return scores, ids


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, number of terms, and the vocabulary's terms in each document with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            h, first = terms(part.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
            doc = np.repeat(np.arange(len(part)), np.diff(first))
            known = vocabulary[at] == h
            keys, times = np.unique(doc[known] * len(vocabulary) + at[known], return_counts=True)
            doc, term = np.divmod(keys, len(vocabulary))
            cuts = pa.array(np.searchsorted(doc, np.arange(len(part) + 1)), pa.int32())
            lists = {"terms": pa.ListArray.from_arrays(cuts, pa.array(term, pa.int32())), "times": pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))}
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n": pa.array(np.diff(first))} | lists)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return cut_lineage(rows.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>"))


def _best_of_tasks(counted: DataFrame, questions: np.ndarray, weights: np.ndarray, n_docs: int, n_all: int) -> DataFrame:
    """item (row of ``questions``), doc_id and score of each task's best documents."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(questions)

        def look(block: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(block).combine_chunks()
            lists, times = rows.column("terms").combine_chunks(), rows.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            first, term = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), lists.flatten().to_numpy().astype(np.int64)
            m = 25 + 75 * rows.column("n").to_numpy() * n_docs // n_all
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(m, np.diff(first))))
            tree = BallTree(rows.column("doc_id").to_numpy(), first, term, value, len(weights))
            for i, question in enumerate(questions):
                best[i] = tree.search(question, *best[i])

        block, size = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, BLOCK - size)
                block, size, batch = [*block, part], size + len(part), batch.slice(len(part))
                if size == BLOCK:
                    look(block)
                    block, size = [], 0
        if block:
            look(block)
        item = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_pydict({"item": pa.array(item), "doc_id": pa.array(ids), "score": pa.array(scores)})

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(rank, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, rank, doc_id and score of the ten best documents of every item.

    A term is a run of letters, digits and characters outside ASCII; upper-case
    ASCII letters count as lower-case.  Rare terms weigh more, and a document's
    repeats of a term count less the longer it is.  Items without a match, null
    and empty texts among them, have no rows.  Repeated rows of ``items`` are
    answered once; an item_id with several texts is answered for each.  Documents
    without a doc_id count in the statistics but are never named.  Items are
    answered ``ITEMS_AT_ONCE`` at a time, so what tasks carry stays bounded.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").where("text is not null").distinct()
    groups = -(-asked.count() // ITEMS_AT_ONCE)
    found = None
    for group in range(groups):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").toArrow()
        h, first = terms(some.column("text"))
        vocabulary, at = np.unique(h, return_inverse=True)
        if not len(vocabulary):
            continue
        counted = _count_terms(docs, vocabulary)
        n_docs, n_all = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = counted.select(F.explode("terms").alias("t")).groupBy("t").count().toPandas()
        df = np.zeros(len(vocabulary))
        df[holding["t"].to_numpy(np.int64)] = holding["count"]
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        questions = np.zeros((len(some), len(vocabulary)), np.int64)
        np.add.at(questions, (np.repeat(np.arange(len(some)), np.diff(first)), at), 1)
        names = spark.createDataFrame(some.select(["item_id"]).append_column("item", pa.array(np.arange(len(some)))))
        best = _best_of_tasks(counted, questions, weights, n_docs, n_all)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
        part = best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return found


def search_corpus(spark, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
