"""Periodic runs in texts: stretches of words that repeat with a fixed period, and the text without them.

A run is as long as it can be with its smallest period, and at least ``LEAST`` words and three periods.
For every period p a grid of places is looked at, wide enough apart that any run holds one of them
(their number is n / p for each p, a harmonic sum).  Where the words there and p later agree, longest
common extensions give the ends of the run.

An extension between any two places takes a difference cover: for every distance between two places
there is a short step after which both are in the cover.  So only the suffixes at places of the cover are
sorted, in blocks of a cover's length; few words are compared up to the next such places, and the
smallest common prefix between their ranks, from a sparse table, gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.words import Slice, mix, slices
from churnspark.sources.tables import read_table

LEAST = 24  # words of a run
AGREE = 8  # words that must agree at a place before extensions are looked up
PAIRS = 1 << 18  # places looked at together
#: A difference cover: every distance modulo PERIOD is one between two of these places.
PERIOD, COVER = 31, np.array([1, 5, 11, 24, 25, 27])

_IN_COVER = np.full(PERIOD, -1)
_IN_COVER[COVER] = np.arange(len(COVER))
#: For a distance d, a place x of the cover with x + d in the cover too.
_MEETING = np.array([next(x for x in COVER if (x + d) % PERIOD in COVER) for d in range(PERIOD)])


class Extensions:
    """Longest common extensions between places of an array of word hashes that ends with a word of its own."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.concatenate([words, np.zeros(2 * PERIOD, np.uint64)])
        at = (np.arange(0, len(words), PERIOD)[:, None] + COVER).ravel()
        at = at[at < len(words)]
        block = np.zeros(len(at), np.uint64)
        for k in range(PERIOD):
            block = mix(block * np.uint64(0x9FB21C651E98DF25) + self.words[at + k])
        levels = [_ranks(block)]
        while len(at) and levels[-1].max() + 1 < len(at):
            step, rank = len(COVER) << len(levels) - 1, levels[-1].astype(np.int64)
            later = np.zeros(len(at), np.int64)
            later[:-step] = rank[step:]
            levels.append(_ranks(rank * len(at) + later))
        self.rank = levels.pop()
        order = np.argsort(self.rank)
        one, other = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), np.int32)
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][one] == levels[k][other]
            common += same.astype(np.int32) << k
            one += same * (len(COVER) << k)
            other += same * (len(COVER) << k)
        self.least = [common]  # of 1, 2, 4, ... neighbours in order
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _compare(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many words agree from two places on, up to a limit of at most PERIOD."""
        found, same = np.zeros(len(one), np.int64), np.ones(len(one), bool)
        for k in range(int(limit.max(initial=0))):
            same = same & (k < limit) & (self.words[one + k] == self.words[other + k])
            if not same.any():
                break
            found += same
        return found

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words agree from each of two different places on."""
        step = (_MEETING[(other - one) % PERIOD] - one) % PERIOD
        found = self._compare(one, other, step)
        far = np.flatnonzero(found == step)
        a, b = one[far] + step[far], other[far] + step[far]
        ranks = np.sort([self.rank[x // PERIOD * len(COVER) + _IN_COVER[x % PERIOD]] for x in (a, b)], axis=0)
        width = ranks[1] - ranks[0]
        level = np.frexp(width)[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            own = level == k
            least = self.least[k]
            blocks[own] = np.minimum(least[ranks[0][own]], least[ranks[1][own] - (1 << k)])
        a, b = a + PERIOD * blocks, b + PERIOD * blocks
        found[far] += PERIOD * blocks + self._compare(a, b, np.full(len(far), PERIOD))
        return found


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int32)


def places(begin: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) of the grids of all texts, by rising period."""
    most = np.where(size >= LEAST, size // 3, 0)
    text = np.repeat(np.arange(len(size)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    order = np.argsort(period, kind="stable")
    text, period = text[order], period[order]
    # a run and its copy one period later share this many places where AGREE words agree, at least
    step = np.maximum(LEAST - period, 2 * period) - AGREE + 1
    many = -(-(size[text] - period - AGREE + 1) // step)
    until = np.cumsum(many)
    start = 0
    while start < len(text):
        before = until[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(until, before + PAIRS, "right")))
        own = np.repeat(np.arange(start, stop), many[start:stop])
        turn = np.arange(len(own)) - (until[own] - many[own] - before)
        yield text[own], begin[text[own]] + turn * step[own], period[own]
        start = stop


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order; starts count from the text's first word.

    ``words`` are hashes of the words of all texts, ``bounds`` says where each text begins, and the end.
    """
    texts = np.arange(len(bounds) - 1)
    # every text gets a last word of its own, so that no extension leaves it
    ends = mix(texts.astype(np.uint64) + np.uint64(1 << 63))
    words, bounds = np.insert(words, bounds[1:], ends), bounds + np.arange(len(bounds))
    agree = words.copy()
    for step in (1, 2, 4):
        agree[:-step] = mix(agree[:-step] * np.uint64(0x9FB21C651E98DF25) + agree[step:])
    extensions, found = None, [np.zeros((4, 0), np.int64)]
    reach, known = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)  # end and period of a run there
    for text, place, period in places(bounds[:-1], np.diff(bounds) - 1):
        hit = np.flatnonzero(agree[place] == agree[place + period])
        # multiples of a known run's period say nothing new within it
        hit = hit[(place[hit] + period[hit] >= reach[place[hit]]) | (period[hit] % known[place[hit]] > 0)]
        if not len(hit):
            continue
        extensions = extensions or Extensions(words)
        text, place, period = text[hit], place[hit], period[hit]
        end = place + period + extensions.common(place, place + period)
        first = np.unique(np.stack([period, end]), axis=1, return_index=True)[1]
        text, high, period, end = text[first], place[first], period[first], end[first]
        low = bounds[text]
        while (low < high).any():  # the first place from which the words agree up to the same end
            middle = (low + high) // 2
            far = middle + period + extensions.common(middle, middle + period) == end
            low, high = np.where(far, low, middle + 1), np.where(far, middle, high)
        long = end - high >= np.maximum(LEAST, 3 * period)
        new = np.stack([text, high, end, period])[:, long]
        found.append(new)
        for _, start, stop, own in new.T[::-1].tolist():
            reach[start:stop], known[start:stop] = stop, own
    text, start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))  # the same stretch with multiples of its period comes later
    text, start, end, period = text[order], start[order], end[order], period[order]
    once = np.ones(len(text), bool)
    once[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([text, start - bounds[text], end - start, period], axis=1)[once]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def without(part: Slice, start: np.ndarray, end: np.ndarray, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts of a slice with every run cut to its first period, and one space between words."""
    change = np.zeros(len(start) + 1, np.int64)
    begin = first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    bounds = np.searchsorted(kept, first)
    gap = np.ones(len(kept), np.int64)
    gap[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
    size = end[kept] - start[kept] + gap
    until = np.concatenate([[0], np.cumsum(size)])
    body = part.data[np.repeat(start[kept] - gap - until[:-1], size) + np.arange(until[-1])]
    body[until[:-1][gap > 0]] = 32
    return pa.Array.from_buffers(pa.large_string(), part.rows, [None, pa.py_buffer(until[bounds]), pa.py_buffer(body)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length and period in words, by start, then period) and collapsed text.

    Null, empty and short texts have no runs; ``collapsed`` is never null.  Repeated rows are each read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                start, end = part.words()
                first = part.first_word(start)
                runs = find_runs(part.hashes(start, end), first)
                until = np.searchsorted(runs[:, 0], np.arange(part.rows + 1)).astype(np.int32)
                parts = pa.StructArray.from_arrays([pa.array(x) for x in runs.T[1:]], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.first_row:part.first_row + part.rows], pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(until), parts), without(part, start, end, first, runs).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def longest(runs: Column) -> Column:
    """The run with the most repetitions (exactly length / period); the first of equal ones; null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))


def digests(found: DataFrame) -> DataFrame:
    """One row a text: number of runs, the one with the most repetitions, and digests of all runs and the rest."""
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", *(x[n].cast("string") for n in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("top", longest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
