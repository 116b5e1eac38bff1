"""JSON Lines export and import keep every value of the four inputs."""

from __future__ import annotations

import datetime as dt
import uuid

from offerlens.sources import tables


def _round_trip(spark, scratch_dir, name, rows):
    df = spark.createDataFrame(rows, tables.SCHEMAS[name])
    path = f"{scratch_dir}/jsonl-{name}-{uuid.uuid4().hex}"
    tables.write_jsonl(df, path)
    back = tables.read_jsonl(spark, path, name)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_transcript_keeps_payload_text_and_microseconds(spark, scratch_dir):
    # Made-up events: odd payloads, a null person and repeated copies of one event.
    rows = [
        (0, "p1", "offer received", '{"offer id": "o1"}', 0, dt.datetime(2026, 1, 5, 0, 0, 2, 998941)),
        (1, "p1", "transaction", '{"amount": 1.51}', 6, dt.datetime(2026, 1, 5, 0, 13, 13, 517521)),
        (1, "p1", "transaction", '{"amount": 1.51}', 6, dt.datetime(2026, 1, 5, 0, 13, 13, 517521)),
        (2, None, "offer completed", '{"offer_id": "o1", "reward": 2}', 12, dt.datetime(2026, 1, 5, 1, 0, 0, 1)),
        (3, "pé", "offer viewed", None, 18, dt.datetime(2026, 1, 5, 2, 0, 0)),
        (4, "p2", "", "{}", 24, dt.datetime(2026, 1, 5, 3, 0, 0, 500000)),
    ]
    _round_trip(spark, scratch_dir, "offer_transcript", rows)


def test_catalogue_profiles_and_requests_keep_lists_and_nulls(spark, scratch_dir):
    _round_trip(
        spark,
        scratch_dir,
        "offer_portfolio",
        [("o1", "bogo", 10, 10, 7.0, ["web", "email"]), ("o2", "informational", 0, 0, 0.5, []), ("o3", "discount", 5, 2, 3.0, None), ("o4", "discount", 7, 3, 7.0, ["web", "web"])],
    )
    _round_trip(
        spark,
        scratch_dir,
        "member_profiles",
        [("u1", "F", 20, 100000.0, 20180101), ("u2", None, 118, None, 20170505), ("u3", " M", None, 0.0, 20160101)],
    )
    _round_trip(
        spark,
        scratch_dir,
        "rec_requests",
        [(1, "u1", 0.7, dt.datetime(2026, 2, 1, 9, 0, 0, 123456)), (2, None, None, dt.datetime(2026, 2, 1, 9, 0, 1)), (3, "", 1.5, dt.datetime(2026, 2, 1, 9, 0, 2))],
    )


def test_log_lines_are_numbered_through_all_files(spark, tmp_path):
    # Made up for the test: equal lines, a missing person and an amount whose text must stay as written.
    line = '{"person":"u1","event":"transaction","value":{"amount": 3.10},"time":0}'
    files = {"a.json": [line, line], "b.json": ['{"person":null,"event":"offer viewed","value":null,"time":5}'], "c.json": [line]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    rows = sorted(tables.read_unordered_log(spark, str(tmp_path)).select("seq", "person", "value", "time").collect())
    payload = '{"amount": 3.10}'
    assert [tuple(r) for r in rows] == [(1, "u1", payload, 0), (2, "u1", payload, 0), (3, None, None, 5), (4, "u1", payload, 0)]
