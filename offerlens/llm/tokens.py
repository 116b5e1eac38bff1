"""Token ids of whole texts with a tokenizer of the tokenizers library.

Both byte-level and word-level vocabularies split a text before every run of
white space, so the ids of a text are the ids of its pieces "white space +
word", one after another.  Each distinct piece is encoded once per worker and
looked up by its hash afterwards.  Texts with white space outside ASCII, where
that split does not hold, are encoded as one piece.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pandas as pd

from offerlens.llm import texts

_WIDE_SPACE = re.compile("[" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]")
_WIDE_BYTES = np.zeros(256, bool)
_WIDE_BYTES[[0xC2, 0xE1, 0xE2, 0xE3]] = True  # first bytes of those characters


def load_vocabulary(name: str, folder: str | None = None) -> str:
    """JSON of a tokenizer file; tasks get this text, so only the session's own machine needs the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_ENCODERS: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The encoder of this worker process, which later tasks find with what it has learned."""
    if vocabulary not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary] = Encoder(vocabulary)
    return _ENCODERS[vocabulary]


class Encoder:
    """Encodes batches of texts; remembers at most ``remember`` distinct pieces."""

    def __init__(self, vocabulary: str, remember: int = 2_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(vocabulary)
        self.model.encode_special_tokens = True
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, strings: list[str]) -> None:
        if len(self.keys) + len(keys) > self.remember:
            self._forget()
        ids = [e.ids for e in self.model.encode_batch_fast(strings, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum()))
        begin = np.cumsum(size) - size + len(self.pool)
        self.pool = np.concatenate([self.pool, flat])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.begin, self.size = np.insert(self.begin, at, begin[order]), np.insert(self.size, at, size[order])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the position where each text's ids start."""
        _, ends, _ = texts.words(data, bounds)
        cut = np.zeros(len(data) + 1, bool)
        cut[ends] = cut[bounds] = True
        wide = np.unique(np.searchsorted(bounds, np.flatnonzero(_WIDE_BYTES[data]), "right") - 1)
        raw = data.tobytes()
        for d in wide:
            if _WIDE_SPACE.search(raw[bounds[d] : bounds[d + 1]].decode()):
                cut[bounds[d] + 1 : bounds[d + 1]] = False
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        inverse, keys = pd.factorize(texts.hash_spans(data, starts, ends))
        for _ in range(2):  # learning may forget what was known before
            at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
            new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
            if not len(new):
                break
            if len(self.keys) + len(new) > self.remember:
                self._forget()
                new = np.arange(len(keys))
            sample = np.empty(len(keys), np.int64)
            sample[inverse[::-1]] = np.arange(len(inverse))[::-1]
            self._learn(keys[new], [raw[starts[i] : ends[i]].decode() for i in sample[new]])
        at = np.searchsorted(self.keys, keys)[inverse]
        size = self.size[at]
        ids = self.pool[texts.ragged(self.begin[at], size)]
        total = np.concatenate([[0], np.cumsum(size)])
        return ids, total[np.searchsorted(starts, bounds)]
