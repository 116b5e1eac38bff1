"""Packs documents into training sequences with as little padding as possible.

The lengths of all pieces form a histogram with at most ``size`` bars, however
large the corpus is.  Patterns of two to four lengths that fill a sequence are
listed, non-negative least squares says how often to repeat each, and the
rounded repeats are taken.  What is left is packed best-fit, longest first,
again by counts rather than by documents.  Every piece then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm import texts, tokens
from offerlens.sources.storage import cut_lineage

SALTS = 512


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int, keep_ids: bool = False) -> DataFrame:
    """Ids of each text and ``end_id``, cut into pieces of ``size``; only the first piece may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(vocabulary)
        for part in texts.pieces(batches):
            ids, at = encoder.encode(*texts.buffer(part.column("text")))
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            total = np.diff(at) + 1
            count = -(-total // size)
            first = total - (count - 1) * size
            doc = np.repeat(np.arange(len(total)), count)
            piece = texts.ragged(np.zeros(len(total), np.int64), count)
            start = np.where(piece > 0, first[doc] + (piece - 1) * size, 0)
            length = np.where(piece > 0, size, first[doc])
            begin = (np.cumsum(total) - total)[doc] + start
            spans = list(zip(begin.tolist(), (begin + length).tolist()))
            out = {
                "doc_id": part.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()),
            }
            if keep_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def patterns(lengths: np.ndarray, size: int, most: int = 60_000) -> np.ndarray:
    """Rows of up to four lengths (0: unused) that fill a sequence exactly or nearly."""
    have = np.zeros(size + 1, bool)
    have[lengths] = True
    near = np.maximum.accumulate(np.where(have, np.arange(size + 1), 0))  # the longest length that still fits
    found = [np.stack([lengths, near[size - lengths]], 1)]
    stride = max(1, len(lengths) ** 2 // most)
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    keep = (a >= b) & (a + b < size)
    a, b = a[keep][::stride], b[keep][::stride]
    c = near[size - a - b]
    found += [np.stack([a, b, c], 1), np.stack([a, b, near[(size - a - b) // 2], near[size - a - b - near[(size - a - b) // 2]]], 1)]
    rows = np.concatenate([np.pad(x, ((0, 0), (0, 4 - x.shape[1]))) for x in found])
    rows = np.unique(-np.sort(-rows, axis=1), axis=0)
    return rows[rows.sum(1) >= size - max(2, size // 256)]


def repeats(rows: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative least squares fit of pattern counts to the histogram, by multiplicative updates."""
    target = histogram.astype(float).copy()
    target[0] = 0

    def content(x: np.ndarray) -> np.ndarray:
        total = np.bincount(rows.ravel(), np.repeat(x, 4), len(target))
        total[0] = 0
        return total

    def gain(bars: np.ndarray) -> np.ndarray:
        return bars[rows].sum(1)

    x, aim = np.full(len(rows), target.sum() / max(1, 4 * len(rows))), gain(target)
    for _ in range(rounds):
        x *= aim / np.maximum(gain(content(x)), 1e-12)
    return x


def plan(histogram: np.ndarray, size: int) -> np.ndarray:
    """Places for all pieces, as rows (length, first rank, first sequence, offset, count).

    Piece number ``first rank + i`` of that length goes to sequence
    ``first sequence + i``.  The number of rows depends on ``size``, not on how
    many pieces there are.
    """
    left, used, places, sequence = histogram.astype(np.int64).copy(), np.zeros(size + 1, np.int64), [], 0

    def place(length: int, first: int, offset: int, count: int) -> None:
        places.append((length, used[length], first, offset, count))
        used[length] += count
        left[length] -= count

    place(size, 0, 0, int(left[size]))
    sequence = int(used[size])
    for _ in range(4):
        lengths = np.flatnonzero(left[1:size]) + 1
        rows = patterns(lengths, size) if len(lengths) else np.zeros((0, 4), np.int64)
        if not len(rows):
            break
        times = np.rint(repeats(rows, left)).astype(np.int64)
        taken = 0
        for p in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
            parts, need = np.unique(rows[p][rows[p] > 0], return_counts=True)
            count = int(min(times[p], (left[parts] // need).min()))
            if count:
                offset = 0
                for length in rows[p][rows[p] > 0]:
                    place(int(length), sequence, offset, count)
                    offset += int(length)
                sequence, taken = sequence + count, taken + count
        if taken < 0.01 * left.sum():
            break
    room: dict[int, list[tuple[int, int]]] = {}  # by free tokens: runs of sequences
    for length in range(size - 1, 0, -1):
        while left[length]:
            free = min((r for r in room if r >= length), default=size)
            first, count = room[free].pop() if free < size else (sequence, int(left[length]) if 2 * length > size else -(-int(left[length]) // (size // length)))
            if free < size and not room[free]:
                del room[free]
            if free == size:
                sequence += count
            take = min(count, int(left[length]))
            place(length, first, size - free, take)
            if take < count:
                room.setdefault(free, []).append((first + take, count - take))
            if free > length:
                room.setdefault(free - length, []).append((first, take))
    return np.array([p for p in places if p[4]], np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``size`` tokens.

    Ranks within a length come from counts per length and salt, so a length
    that a third of all pieces share is ranked by many tasks.
    """
    pieces = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    counts = cut_lineage(pieces.groupBy("length", "_salt").agg(F.count("*").alias("_n")))
    histogram = np.zeros(size + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # at most ``size`` rows
        histogram[r["length"]] = r["n"]
    table = plan(histogram, size)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    keys = table[:, 0] << 48 | table[:, 1]

    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")).drop("_n")
    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("_rank", rank).join(before, ["length", "_salt"]).withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_before", "_salt")
    names = [c for c in ranked.columns if c != "_rank"]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, length << 48 | number, "right") - 1
            columns = {c: batch.column(c) for c in names}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(table[at, 2] + number - table[at, 1]), "offset": pa.array(table[at, 3])})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(locate, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack all documents; null texts count as empty, so they take one token.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, and
    with ``keep_ids`` the ids themselves.  Repeated rows are packed each.
    """
    return pack(cut_lineage(token_pieces(docs, vocabulary, end_id, size, keep_ids)), size)


def pack_corpus(spark, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokens.load_vocabulary("byte_bpe_50k.json"))
