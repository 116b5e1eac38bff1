"""Removes passages that an earlier document already has.

Every window of ``width`` words has an anchor, the run of ``ANCHOR`` words with
the smallest hash in it.  Neighbouring windows with the same anchor form one
span, which is described by a few numbers.  Only spans whose anchor occurs in
more than one document can repeat.  Of those, one copy of each distinct span
travels to its anchor's bucket with its windows packed together, and there every
window gets the smallest doc_id that has it.  Buckets are aggregated by anchor
and window, so a passage that very many documents share is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.sources.storage import cut_lineage

ANCHOR = 24
_KEYS = ["_doc", "_key"]


def _lists(begin: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values))


def _leftmost_minimum(h: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every run of ``width`` values."""
    at, have = np.arange(len(h)), 1
    while have < width:
        step = min(have, width - have)
        a, b = at[:-step], at[step:]
        at = np.where(h[b] < h[a], b, a)
        have += step
    return at


def spans(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor and identity of every span."""
    starts, ends, first = texts.words(data, bounds)
    h = texts.hash_spans(data, starts, ends)
    at, text = texts.complete(first, width)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    runs, windows = texts.joined(h, min(ANCHOR, width)), texts.joined(h, width)
    anchor = _leftmost_minimum(runs, width - min(ANCHOR, width) + 1)[at]
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(new[1:], len(at)) - 1
    identity = texts.mix(windows[at[new]] * np.uint64(31) + windows[at[last]] + (last - new).astype(np.uint64))
    return text[new], at[new] - first[text[new]], last - new + 1, runs[anchor[new]].view(np.int64), identity.view(np.int64)


def _digest(raw: bytes) -> str:
    return hashlib.sha256(b" ".join(raw.split())).hexdigest()


def remove_repeats(docs: DataFrame, width: int = 50, keep_text: bool = False) -> DataFrame:
    """Cut every word covered by a window of ``width`` words that also starts in a document with a smaller doc_id.

    Windows are judged on the input.  Returns doc_id, n_words, n_removed,
    kept_sha256 (of the kept words joined by one space) and, with
    ``keep_text``, kept_text.  Null texts count as empty.  Rows with a null
    doc_id count as later than all others.  Repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_doc"), F.xxhash64("text").alias("_key"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            data, bounds = texts.buffer(part.column("text"))
            text, first, count, anchor, identity = spans(data, bounds, width)
            at, raw = np.searchsorted(text, np.arange(len(part) + 1)), data.tobytes()
            n_words = np.diff(texts.words(data, bounds)[2])
            out = {c: part.column(c) for c in ("doc_id", *_KEYS)} | {"n_words": pa.array(n_words)}
            out["sha"] = pa.array([_digest(raw[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())
            out["text"] = part.column("text") if keep_text else pa.nulls(len(part), pa.string())
            yield pa.RecordBatch.from_pydict(out | {"first": _lists(at, first.astype(np.int32)), "count": _lists(at, count.astype(np.int32)), "anchor": _lists(at, anchor), "identity": _lists(at, identity)})

    summary = cut_lineage(docs.mapInArrow(describe, "doc_id long, _doc long, _key long, n_words long, sha string, text string, first array<int>, count array<int>, anchor array<long>, identity array<long>"))
    flat = summary.select(*_KEYS, F.inline(F.arrays_zip("first", "count", "anchor", "identity")))
    shared = flat.groupBy("anchor").agg(F.min("_doc").alias("lo"), F.max("_doc").alias("hi")).where("lo < hi").select("anchor")
    # Repeated rows share their keys and go on as one.
    found = cut_lineage(flat.join(shared, "anchor").dropDuplicates(["anchor", *_KEYS, "first"]))
    texts_of = cut_lineage(docs.select(*_KEYS, "text").join(found.select(*_KEYS).distinct(), _KEYS).dropDuplicates(_KEYS))

    # One copy of each distinct span, from the first document that has it.
    copy = found.groupBy("anchor", "identity").agg(F.min(F.struct("_doc", "_key", "first", "count")).alias("s")).select("anchor", "identity", "s.*")
    wanted = copy.groupBy(*_KEYS).agg(F.collect_list(F.struct("first", "count", "anchor", "identity")).alias("spans"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            data, bounds = texts.buffer(part.column("text"))
            starts, ends, first = texts.words(data, bounds)
            windows = texts.joined(texts.hash_spans(data, starts, ends), width)
            lists = part.column("spans")
            rows, doc = lists.flatten(), np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            begin, count = first[doc] + rows.field("first").to_numpy(), rows.field("count").to_numpy()
            packed = _lists(np.append(0, np.cumsum(count)), windows[texts.ragged(begin, count)].view(np.int64))
            yield pa.RecordBatch.from_pydict({"anchor": rows.field("anchor"), "identity": rows.field("identity"), "_doc": part.column("_doc").take(pa.array(doc)), "packed": packed})

    sent = texts_of.join(wanted, _KEYS).select("_doc", "text", "spans").mapInArrow(pack, "anchor long, identity long, _doc long, packed array<long>")
    windows = cut_lineage(sent).select("anchor", "identity", "_doc", F.posexplode("packed").alias("place", "window"))
    earliest = windows.groupBy("anchor", "window").agg(F.min("_doc").alias("lo"))
    judged = windows.drop("_doc").join(earliest, ["anchor", "window"]).groupBy("anchor", "identity").agg(F.collect_list(F.struct("place", "lo")).alias("seen"))
    cut = found.join(judged, ["anchor", "identity"]).select(*_KEYS, F.expr("transform(filter(seen, x -> x.lo < _doc), x -> first + x.place)").alias("cut")).where("size(cut) > 0")
    cut = cut.groupBy(*_KEYS).agg(F.flatten(F.collect_list("cut")).alias("cut"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.pieces(batches):
            data, bounds = texts.buffer(part.column("text"))
            starts, ends, first = texts.words(data, bounds)
            lists, raw = part.column("cut"), data.tobytes()
            doc = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            at = first[doc] + lists.flatten().to_numpy()
            edge = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + width, minlength=len(starts) + 1)
            gone = np.cumsum(edge)[: len(starts)] > 0
            kept = []
            for a, b in zip(first[:-1], first[1:]):
                stay = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[s:e] for s, e in zip(starts[stay].tolist(), ends[stay].tolist())]))
            removed = np.concatenate([[0], np.cumsum(gone)])
            out = {c: part.column(c) for c in _KEYS} | {"n_removed": pa.array(np.diff(removed[first]), pa.int64())}
            out |= {"kept": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
            yield pa.RecordBatch.from_pydict(out | {"kept_text": pa.array([k.decode() for k in kept] if keep_text else [None] * len(kept), pa.string())})

    removed = texts_of.join(cut, _KEYS).mapInArrow(remove, "_doc long, _key long, n_removed long, kept string, kept_text string")
    out = summary.join(removed, _KEYS, "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept", "sha").alias("kept_sha256"), F.coalesce("kept_text", "text").alias("kept_text"))
    return out if keep_text else out.drop("kept_text")


def remove_repeated_passages(spark, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more from every document that is not the first to hold them."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
