"""Token-id files coded with a static range asymmetric numeral system.

The corpus is cut into shards of neighbouring documents, and a shard into
stretches of bounded size.  Each stretch has one frequency table, made from all
of its tokens and shared by its blocks.  A block
holds whole documents and many interleaved coder states, which NumPy advances
together.  Every block row carries its checkpoint (how many tokens of the shard
come before it) and a checksum, so blocks decode in parallel and in any order.
The files are Parquet, so they can lie in any store that Spark reaches and a
lost task leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts, tokens
from offerlens.sources.storage import new_run_dir

SCALE = 18  # frequencies of a table sum to 2**SCALE
LANES = 4096
BLOCK_TOKENS = 1 << 21
_LOW = np.uint64(1 << 31)
_SHIFT = np.uint64(32)

BLOCKS = "shard int, block int, first_token long, n_tokens long, lanes int, doc_ids array<long>, lengths array<long>, frequencies binary, states binary, payload binary, crc32 long"


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that occur and their shares of 2**SCALE, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"a shard holds {len(symbols)} distinct ids; SCALE allows {1 << SCALE}")
    share = np.maximum(1, counts[symbols] * ((1 << SCALE) / max(1, len(ids)))).astype(np.int64)
    spare = (1 << SCALE) - int(share.sum())
    order = np.argsort(-share, kind="stable")
    if spare > 0:
        share[order[0]] += spare
    while spare < 0:  # rare symbols were raised to 1; the frequent ones pay for them
        top = order[share[order] > 1]
        cut = np.minimum(share[top] - 1, np.maximum(1, share[top] * -spare // int(share[top].sum())))
        cut = np.where(np.cumsum(cut) <= -spare, cut, 0)
        if not cut.any():
            cut[0] = min(-spare, int(share[top[0]]) - 1)
        share[top] -= cut
        spare += int(cut.sum())
    return symbols, share


def encode(ids: np.ndarray, symbols: np.ndarray, share: np.ndarray) -> tuple[int, bytes, bytes]:
    """Lanes, final states and payload of a block; token i belongs to lane i % lanes."""
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    width = np.zeros(int(symbols[-1]) + 1, np.uint64)
    start = width.copy()
    width[symbols] = share
    start[symbols] = np.cumsum(share) - share
    state, out = np.full(lanes, _LOW), []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        part = ids[at : at + lanes]
        x, f = state[: len(part)], width[part]
        full = x >= f << np.uint64(63 - SCALE)
        out.append(x[full].astype("<u4"))
        x = np.where(full, x >> _SHIFT, x)
        q = x // f
        state[: len(part)] = (q << np.uint64(SCALE)) + (x - q * f) + start[part]
    return lanes, state.astype("<u8").tobytes(), np.concatenate(out[::-1]).tobytes()


def decode(n: int, lanes: int, states: bytes, payload: bytes, symbols: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The ids that :func:`encode` was given."""
    slot = np.repeat(np.arange(len(symbols)), share)
    width, start = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    state, stream, read = np.frombuffer(states, "<u8").copy(), np.frombuffer(payload, "<u4"), 0
    ids, low = np.empty(n, np.int32), np.uint64((1 << SCALE) - 1)
    for at in range(0, n, lanes):
        x = state[: min(lanes, n - at)]
        rest = x & low
        s = slot[rest]
        ids[at : at + lanes] = symbols[s]
        x = width[s] * (x >> np.uint64(SCALE)) + rest - start[s]
        need = np.flatnonzero(x < _LOW)
        x[need] = (x[need] << _SHIFT) | stream[read : read + len(need)]
        read += len(need)
        state[: len(x)] = x
    return ids


def _checksum(row: dict) -> int:
    head = np.array([row["first_token"], row["n_tokens"], row["lanes"], *row["lengths"]], "<i8").tobytes()
    return zlib.crc32(row["payload"], zlib.crc32(row["states"], zlib.crc32(row["frequencies"], zlib.crc32(head))))


def _stretches(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Ids, document sizes and doc_ids of neighbouring documents, handed on as soon as they have ``most`` ids."""
    encoder, held, sizes, doc_ids, size = tokens.encoder(vocabulary), [], [], [], 0
    for part in texts.pieces(batches):
        ids, at = encoder.encode(*texts.buffer(part.column("text")))
        held.append(np.insert(ids, at[1:], end_id).astype(np.uint16 if ids.max(initial=end_id) < 1 << 16 else np.int32))
        sizes.append(np.diff(at) + 1)
        doc_ids += part.column("doc_id").to_pylist()
        size += len(held[-1])
        if size >= most:
            yield np.concatenate(held), np.concatenate(sizes), doc_ids
            held, sizes, doc_ids, size = [], [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(sizes), doc_ids


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, path: str | None = None, table_tokens: int = 1 << 25) -> str:
    """Write the ids of all texts, each followed by ``end_id``, in ascending doc_id order; returns the folder.

    Null texts count as empty, null doc_ids come first, and repeated rows are
    all written.  Rows are dealt out by ranges of doc_id, one shard a task.  A
    task holds the ids of one stretch, about ``table_tokens``, however large its
    shard is.
    """
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("lanes", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("frequencies", pa.binary()), ("states", pa.binary()), ("payload", pa.binary()), ("crc32", pa.int64())])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = block = 0
        for ids, sizes, doc_ids in _stretches(batches, vocabulary, end_id, table_tokens):
            symbols, share = frequencies(ids)
            table = zlib.compress(np.concatenate([np.diff(symbols, prepend=0), share]).astype("<u4").tobytes(), 6)
            ends, first = np.cumsum(sizes), 0
            while first < len(sizes):
                begin = int(ends[first] - sizes[first])
                last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, "right")))
                part = ids[begin : int(ends[last - 1])]
                lanes, states, payload = encode(part, symbols, share)
                row = {"shard": TaskContext.get().partitionId(), "block": block, "first_token": before + begin, "n_tokens": len(part), "lanes": lanes, "doc_ids": doc_ids[first:last], "lengths": sizes[first:last].tolist(), "frequencies": table, "states": states, "payload": payload}
                yield pa.RecordBatch.from_pylist([row | {"crc32": _checksum(row)}], schema)
                first, block = last, block + 1
            before += len(ids)

    path = path or new_run_dir(docs.sparkSession, "token_files")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shard, BLOCKS).write.mode("errorifexists").option("compression", "none").parquet(path)
    return path


def read_token_files(spark, path: str, keep_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, if wanted, its ids.

    A block whose checksum does not match its content raises an error.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()  # one row per written file
    before, total = {}, 0
    for r in sorted(shards, key=lambda r: r["shard"]):
        before[r["shard"]], total = total, total + r["n"]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if _checksum(row) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
                symbols, share = np.frombuffer(zlib.decompress(row["frequencies"]), "<u4").astype(np.int64).reshape(2, -1)
                ids = decode(row["n_tokens"], row["lanes"], row["states"], row["payload"], np.cumsum(symbols), share).astype("<u4")
                sizes = np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                spans = list(zip((ends - sizes).tolist(), ends.tolist()))
                out = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(before[row["shard"]] + row["first_token"] + ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()),
                }
                if keep_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(out)

    return blocks.mapInArrow(restore, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def encode_corpus(spark, data_dir: str) -> DataFrame:
    """Write all documents as coded token files, read the files back and describe each document's ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = write_token_files(docs, tokens.load_vocabulary("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path, keep_ids=False)
