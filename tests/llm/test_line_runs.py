"""Line removal against a plain search, with runs that overlap themselves and each other."""

from __future__ import annotations

import random

import pytest

from offerlens.llm import lines


def plain(rows: list, least: int) -> dict:
    """doc_id -> text, by listing every shortest run of ``least`` words that starts or ends at a line."""
    runs: dict = {}
    split = {i: [line for line in (text or "").split("\n") if line] for i, text in rows}
    for doc, own in split.items():
        spans = set()
        for i in range(len(own)):
            spans |= {(i, j) for j in range(i + 1, len(own) + 1) if sum(len(s.split()) for s in own[i:j]) >= least > sum(len(s.split()) for s in own[i : j - 1])}
            spans |= {(j, i + 1) for j in range(i + 1) if sum(len(s.split()) for s in own[j : i + 1]) >= least > sum(len(s.split()) for s in own[j + 1 : i + 1])}
        for a, b in spans:
            runs.setdefault(tuple(own[a:b]), []).append((doc, a, b))
    stay, gone = set(), set()
    for places in runs.values():
        first = min(places)
        stay |= {(first[0], i) for i in range(first[1], first[2])} if len(places) > 1 else set()
        gone |= {(doc, i) for doc, a, b in places for i in range(a, b) if doc != first[0] or a >= first[2]}
    return {doc: [s for i, s in enumerate(own) if (doc, i) not in gone - stay] for doc, own in split.items()}


@pytest.mark.parametrize("seed", range(3))
def test_lines_equal_a_plain_search(spark, seed):
    r = random.Random(seed)
    some = ["la la la la", "ha", "one two three", "a longer line with nine words in it now", " ", "x\r", "menu"]
    rows = [(i, "\n".join(r.choices(some + [f"own {seed} {i} {j}" for j in range(3)], k=r.choice([1, 5, 14])))) for i in range(25)]
    rows += [(30, "la la la la\n" * 3), (31, "ha\n" * 20), (32, "\n\nha\n" * 40), (33, None), (34, ""), (35, rows[4][1])]
    table = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, `odd name` string")
    got = {row["doc_id"]: row for row in lines.delete_repeated_lines(table).collect()}
    assert got[33]["text"] is None and all(row["odd name"] == "kept" for row in got.values())
    for doc, kept in plain(rows, 8).items():
        assert [line for line in (got[doc]["text"] or "").split("\n") if line] == kept, doc


def test_the_first_copy_stays_whole(spark):
    rows = [(1, "la la la la\n" * 3), (2, "ha\n" * 20), (3, "ha\n" * 9)]
    got = {row["doc_id"]: row["text"].split() for row in lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got[1]) == 12 and len(got[2]) == 8 and got[3] == []
