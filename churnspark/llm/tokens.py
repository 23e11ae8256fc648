"""Token ids of whole documents with a public tokenizer, for Arrow batches inside Spark tasks.

Both supported tokenizers split a text before they merge bytes, and never across the cuts made
here: before white space, and between an ASCII letter or digit and ASCII punctuation.  So each
distinct piece is encoded once and its ids are copied to every place where it stands.
Strings of special tokens inside a text are ordinary text: the cuts run through them.  So a special
token can stand between pieces that are encoded together, which is faster than one call for each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from churnspark.llm.words import SPACES, Slice, slices

SLOTS = 1 << 20
POOL = 12 << 20
TOKEN_SLICE = 2 << 20
TOGETHER = 64  # pieces that are encoded as one text

_WORD_END = np.zeros(256, bool)
_WORD_END[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not _WORD_END[c] and c != 39]] = True
#: First two bytes of white space outside ASCII, which the tokenizers join with the space after it.
_WIDE_SPACES = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes slices of documents; keeps the ids of recent pieces in tables of fixed size."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        special = self.tokenizer.get_added_tokens_decoder()
        if not special or not all(re.search(r"[A-Za-z0-9][^\sA-Za-z0-9']", x.content) for x in special.values()):
            raise ValueError("every special token must hold a letter before a punctuation mark, where texts are cut")
        self.between, token = max(special.items())
        self.mark = token.content
        self.key = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int64)
        self.size = np.full(SLOTS, -1, np.int32)
        self.pool = np.empty(POOL, np.uint32)
        self.used = 0

    def _cuts(self, part: Slice) -> np.ndarray:
        """Where pieces begin, and the end of the data."""
        data = part.data
        if not len(data):
            return np.zeros(1, np.int64)
        space = SPACES[data]
        cut = part.edges()
        inner = ~space[:-1] & space[1:]
        body = data.tobytes()
        if any(x in body for x in _WIDE_SPACES):
            lead = (data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3)
            near = np.zeros(len(data) + 3, bool)
            for k in (1, 2):
                near[k:k + len(data)] |= lead
            inner &= ~near[:len(data) - 1]
        cut[1:-1] |= inner | (_WORD_END[data[:-1]] & _MARK[data[1:]])
        return np.flatnonzero(cut)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's documents, and where each document's ids begin (and the end)."""
        cuts = self._cuts(part)
        start, end = cuts[:-1], cuts[1:]
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(part.rows + 1, np.int64)
        code, key = pd.factorize(part.hashes(start, end))
        slot = (key & np.uint64(SLOTS - 1)).astype(np.int64)
        if self.used > POOL // 2:
            self.size[:], self.used = -1, 0
        at, size = self.at[slot], self.size[slot].astype(np.int64)
        new = np.flatnonzero((self.key[slot] != key) | (size < 0))
        if len(new):
            seen = np.empty(len(key), np.int64)
            seen[code] = np.arange(len(code))
            body = part.data.tobytes()
            pieces = [body[a:b].decode("utf-8", "replace")
                      for a, b in zip(start[seen[new]].tolist(), end[seen[new]].tolist())]
            for k in range(0, len(pieces), 20_000):
                some = new[k:k + 20_000]
                lines = [self.mark.join([*pieces[j:min(j + TOGETHER, k + len(some))], ""])
                         for j in range(k, k + len(some), TOGETHER)]
                flat = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(
                    lines, add_special_tokens=False)])
                last = flat == self.between
                size[some] = np.diff(np.flatnonzero(last), prepend=-1) - 1
                flat = flat[~last]
                if self.used + len(flat) > len(self.pool):
                    self.pool = np.concatenate([self.pool, np.empty(len(flat) + POOL, np.uint32)])
                self.pool[self.used:self.used + len(flat)] = flat
                at[some] = self.used + np.cumsum(size[some]) - size[some]
                self.used += len(flat)
            self.key[slot[new]], self.at[slot[new]], self.size[slot[new]] = key[new], at[new], size[new]
        many = size[code]
        until = np.cumsum(many)
        ids = self.pool[np.repeat(at[code] - until + many, many) + np.arange(until[-1])]
        until = np.concatenate([[0], until])
        return ids, until[np.searchsorted(start, part.bounds)]


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, made on first use."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def encoded(texts: pa.Array, definition: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, document bounds in ids) for slices of a text column; null texts are empty."""
    worker = encoder(definition)
    for part in slices(texts, TOKEN_SLICE):
        yield part.first_row, *worker.encode(part)
