"""Payload unpacking on made-up payloads, including malformed ones."""

from __future__ import annotations

import pytest

CASES = [
    ('{"amount": 3.10}', "amount", "3.10", True),
    ('{"amount": 1e2}', "amount", "1e2", True),
    ('{"amount": -0.5}', "amount", "-0.5", True),
    ('{"offer id": "ab"}', "offer_id", "ab", False),
    ('{"reward": 4, "offer_id": "x"}', "reward", "4", True),
    ('{"a": "q\\u0041"}', "a", "qA", False),
    ("{}", None, None, False),
    ('{"amount', None, None, False),
    ('{"amount": 12', None, None, False),
    (None, None, None, False),
    ("[1, 2]", None, None, False),
    ('  {"amount": 0.05, "memo": "x"}  ', "amount", "0.05", True),
]


@pytest.mark.parametrize("value,key,first,is_number", CASES)
def test_first_entry(spark, value, key, first, is_number):
    from offerlens.operators.events import parse_payload

    df = spark.createDataFrame([(value,)], "value string")
    row = parse_payload(df).collect()[0]
    assert row["key"] == key
    assert row["first_value"] == first
    assert row["is_number"] is is_number


def test_plain_payloads_need_no_json_reader_and_read_the_same(spark):
    """Each payload reads as its copy with a leading space, which is not plain; the odd ones are made up."""
    from pyspark.sql import functions as F

    from offerlens.functions.payload import PLAIN_PATTERN
    from offerlens.operators.events import parse_payload

    plain = ['{"amount": 3.10}', '{"offer id": "ab"}', '{"offer_id": "ab", "reward": 5}', '{"": ""}', '{"a": "{\'x\': 1, y}", "a": 2}']
    others = ['{"a": "x\\"y"}', '{"a": "x\ty"}', '{"a": 01}', '{"a": 1,}', '{"a": 1', '{"a": 1} x', '{"a": null}', '{"a": {"b": 1}}', '{"a": 1e3}', "{}"]
    df = spark.createDataFrame([(v,) for v in plain + others], "value string")
    assert sorted(r["value"] for r in df.where(F.col("value").rlike(PLAIN_PATTERN)).collect()) == sorted(plain)
    columns = ("key", "first_value", "is_number", "is_string", "amount")
    got, want = (parse_payload(part).select(*columns).collect() for part in (df, df.select(F.concat(F.lit(" "), "value").alias("value"))))
    assert got == want


def test_truncation_toward_zero(spark):
    from offerlens.operators.events import prepare_events, transactions

    rows = [(1, "p", "transaction", '{"amount": 12.75}', 0, None), (2, "p", "transaction", '{"amount": -0.5}', 0, None)]
    log = spark.createDataFrame(rows, "seq long, person string, event string, value string, time long, ingested_at timestamp")
    got = {r["seq"]: r["amount_units"] for r in transactions(prepare_events(log)).collect()}
    assert got == {1: 12, 2: 0}


@pytest.mark.parametrize("limit", [0, 100])
def test_only_repeated_events_are_compared(spark, monkeypatch, limit):
    """A made-up log with copies, and with rows that have no number: each distinct row stays once."""
    from offerlens.operators import events

    monkeypatch.setattr(events, "MAX_BROADCAST_COPIES", limit)
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, None), (3, None), (3, None), (None, "c"), (None, "c"), (None, "d")]
    log = spark.createDataFrame(rows, "seq long, value string")
    got = [tuple(row) for row in events.drop_copies(log).collect()]
    assert sorted(got, key=str) == sorted(set(rows), key=str)
