"""A small hand-worked data set with its expected results.

All rows are made up for the tests.  Ids are short labels instead of hex
digits; the rules do not depend on the id format.
"""

from __future__ import annotations

import datetime as dt
import os

PORTFOLIO = [
    ("oA", "bogo", 10, 4, 6.0, ["web", "email"]),
    ("oB", "discount", 20, 6, 9.0, ["email"]),
    ("oC", "discount", 5, 1, 2.0, ["social", "mobile"]),
    ("oD", "informational", 0, 0, 1.0, []),
]

PROFILES = [
    ("u1", "F", 20, 20000.0, 20200101),
    ("u2", "M", 21, 20001.0, 20200102),
    ("u3", None, 111, None, 20200103),
    ("u4", "O", 0, 0.0, 20200104),
    ("u5", "F", 110, 100001.0, 20200105),
]

_EVENTS = [
    ("u1", "offer received", '{"offer id": "oA"}'),
    ("u2", "offer received", '{"offer id": "oB"}'),
    ("u3", "offer received", '{"offer id": "oD"}'),
    ("u9", "offer received", '{"offer id": "oZ"}'),
    ("u1", "transaction", '{"amount": 2.9}'),
    ("u1", "transaction", '{"amount": 4.5}'),
    ("u1", "transaction", '{"amount": 6.99}'),
    ("u2", "transaction", '{"amount": 8.0}'),
    ("u2", "transaction", '{"amount": 12.75}'),
    ("u2", "transaction", '{"amount": 16.5}'),
    ("u3", "transaction", '{"amount": 7.8}'),
    ("u4", "transaction", '{"amount": 0.99}'),
    ("u4", "transaction", '{"amount": 1.5}'),
    ("u4", "transaction", '{"amount": 2.5}'),
    ("u1", "offer completed", '{"offer_id": "oA", "reward": 4}'),
    ("u1", "offer completed", '{"offer_id": "oA", "reward": 4}'),
    ("u1", "offer completed", '{"offer_id": "oB", "reward": 6}'),
    ("u2", "offer completed", '{"offer_id": "oB", "reward": 6}'),
    ("u3", "offer completed", '{"offer_id": "oA", "reward": 4}'),
    ("u4", "offer completed", '{"offer_id": "oA", "reward": 4}'),
    ("u2", "offer completed", '{"offer_id": "oC", "reward": 1}'),
    ("u2", "offer completed", '{"offer_id": "oZ", "reward": 1}'),
    ("u9", "offer completed", '{"offer_id": "oA", "reward": 4}'),
    ("u2", "offer completed", '{"reward": 4, "offer_id": "oA"}'),
    ("u4", "offer viewed", '{"offer id": "oC"}'),
]

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def transcript_rows():
    rows = []
    for seq, (person, event, value) in enumerate(_EVENTS):
        rows.append((seq, person, event, value, seq, START + dt.timedelta(hours=seq, minutes=5)))
    # A repeated delivery of event 5: same seq, every column equal.
    rows.append(rows[5])
    return rows


REQUESTS = [
    (0, "u1", 0.9, START),
    (1, "u2", None, START),
    (2, "u3", 0.9, START),
    (3, "u4", 0.999, START),
    (4, "u1\t", 0.9, START),
    (5, "", 0.9, START),
    (6, None, 0.9, START),
    (7, "u1", 1.0, START),
    (8, "u2", 0.0, START),
]

# Expected spend statistics: (n_transactions, mean, sigma).
EXPECTED_SPEND = {"u1": (3, 4.0, 2.0), "u2": (3, 12.0, 4.0), "u3": (1, 7.0, 0.0), "u4": (3, 1.0, 1.0), "u5": (0, 0.0, 0.0)}
# Expected observed yields.
EXPECTED_YIELDS = {("u1", "oA"): 6.0, ("u1", "oB"): 16.0, ("u2", "oB"): 8.0, ("u3", "oA"): 3.0, ("u9", "oA"): None}


def write_fixture(spark, folder: str) -> str:
    from offerlens.sources import tables

    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(PORTFOLIO, tables.PORTFOLIO_SCHEMA).write.mode("errorifexists").parquet(
        tables.table_path(folder, "offer_portfolio")
    )
    spark.createDataFrame(PROFILES, tables.PROFILE_SCHEMA).write.parquet(tables.table_path(folder, "member_profiles"))
    spark.createDataFrame(transcript_rows(), tables.TRANSCRIPT_SCHEMA).write.parquet(
        tables.table_path(folder, "offer_transcript")
    )
    spark.createDataFrame(REQUESTS, tables.REQUEST_SCHEMA).write.parquet(tables.table_path(folder, "rec_requests"))
    return folder
