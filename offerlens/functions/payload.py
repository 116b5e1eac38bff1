"""Unpacking of the event payload.

Each event carries a JSON object as text.  Only its first entry, in text
order, matters: receipts and views carry ``{"offer id": ...}``, completions
``{"offer_id": ..., "reward": ...}`` and transactions ``{"amount": ...}``.
The key ``offer id`` is respelled ``offer_id`` so that all three offer events
share one key.

Spark's JSON reader keeps map keys in text order, which gives the first key
and, for string values, the unescaped text.  It re-renders numbers (``3.10``
becomes ``3.1``), so a number's text is taken from the raw payload with an
anchored pattern that only looks at the first entry.

Nearly all payloads are a few plain strings and numbers.  A pattern recognises
those, and their first key and string are cut from the text, which costs far less
than a JSON reader; all others, broken ones included, go through the reader.
"""

from __future__ import annotations

from pyspark.sql import Column

# A JSON string token, the opening of the object and the first key.
_STRING = r'"(?:[^"\\]|\\.)*"'
_FIRST_ENTRY = r"^\s*\{\s*" + _STRING + r"\s*:\s*"
# The first value when it is a JSON number, captured as written.
FIRST_NUMBER_PATTERN = _FIRST_ENTRY + r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]"
# The first value when it is a JSON string.
FIRST_STRING_PATTERN = _FIRST_ENTRY + '"'
# A whole object of one to four entries, all of them strings without escapes or numbers.
_PLAIN_STRING = r'"[^"\\\x00-\x1F]*"'
_PLAIN_ENTRY = _PLAIN_STRING + ": ?(?:" + _PLAIN_STRING + r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?)"
PLAIN_PATTERN = r"^\{" + _PLAIN_ENTRY + "(?:, ?" + _PLAIN_ENTRY + r"){0,3}\}\z"

OFFER_KEY = "offer_id"
# Key spellings that mean the offer id.
OFFER_KEY_ALIASES = {"offer id": "offer_id"}


def truncate_toward_zero(amount: Column) -> Column:
    """Whole units of an amount, truncated toward zero (12.75 -> 12, -0.5 -> 0)."""
    return amount.try_cast("bigint")
