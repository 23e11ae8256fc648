"""Finding benchmark items in training text, also where a copy was edited or paraphrased.

The items are taken in blocks of bounded size, and every block is held against all documents.  Every
three-word sequence of an item is a seed, as edits may have left any of them.  Where a document holds
a seed, the words around it are aligned with the item (Smith-Waterman over words, in batches), and the
score is the best alignment as a share of a perfect one.  Places that lack too many of the item's words
to reach the limit are passed over first.  Nothing but the finds leaves a task, so no key can become hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.words import Slice, shingles, slices
from churnspark.sources.tables import read_table

ITEMS = 2_000  # of a block
SEED_WORDS = 3
MIN_SCORE = 0.5
CELLS = 4 << 20  # of the alignments computed at a time
PLACES = 1 << 20  # of seeds in items looked up at a time


@dataclass
class Items:
    """A block of items as word hashes, with its distinct sequences and where they stand."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray  # sorted distinct hashes
    seed: np.ndarray  # for every place of a sequence, sorted: its index in seeds,
    item: np.ndarray  # item,
    at: np.ndarray  # and word within the item

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None]) -> Items:
        words, counts = [], []
        for part in slices(pa.array(texts, pa.string())):
            keys, bounds = word_keys(part)
            words.append(keys)
            counts.append(np.diff(bounds))
        words, bounds = np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        place, item = sequences(words, bounds)
        found, seed = np.unique(shingles(words, SEED_WORDS)[place], return_inverse=True)
        order = np.argsort(seed, kind="stable")
        return cls(np.array(ids), words, bounds, found, seed[order], item[order], (place - bounds[item])[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` that hold one of the seeds, and which."""
        if not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        mask = np.uint64((1 << 22) - 1)
        maybe = np.zeros(1 << 22, bool)
        maybe[self.seeds & mask] = True
        near = np.flatnonzero(maybe[keys & mask])
        seed = np.minimum(np.searchsorted(self.seeds, keys[near]), len(self.seeds) - 1)
        hit = self.seeds[seed] == keys[near]
        return near[hit], seed[hit]


def word_keys(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased word hashes of a slice, and where each document's words begin."""
    start, end = part.words()
    return part.hashes(start, end, lower=True), part.first_word(start)


def sequences(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence of SEED_WORDS words begins within one text, and in which."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(words))
    inside = place + SEED_WORDS <= bounds[text + 1]
    return place[inside], text[inside]


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with that row of ``texts``: score and last word.

    A match counts 1, a replaced, missing or added word -1.  Zeros in ``items`` and ones in
    ``texts`` fill the rows up and match nothing.
    """
    step = np.arange(texts.shape[1] + 1, dtype=np.int32)
    above = np.zeros((len(texts), len(step)), np.int32)
    best, last = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int32)
    for column in items.T:
        row = np.maximum(above - 1, 0)
        np.maximum(row[:, 1:], above[:, :-1] + np.where(texts == column[:, None], 1, -1), out=row[:, 1:])
        above = np.maximum.accumulate(row + step, axis=1) - step
        end = above.argmax(axis=1)
        score = above[np.arange(len(end)), end]
        last, best = np.where(score > best, end, last), np.maximum(score, best)
    return best, last


def reachable(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The most that ``align`` can give for each row: words of the item that the text lacks cost 1.

    Words are looked up by some of their bits, so a word may pass for another; that only raises the bound.
    """
    width = 1 << int(8 * texts.shape[1]).bit_length()
    row, mask = np.arange(len(texts))[:, None] * width, np.uint64(width - 1)
    held = np.zeros(len(texts) * width, bool)
    held[row + (texts & mask).astype(np.int64)] = True
    worth = np.where(held[row + (items & mask).astype(np.int64)] & (items != 0), 1, -1)
    total = np.pad(np.cumsum(worth, axis=1), ((0, 0), (1, 0)))
    return (total - np.minimum.accumulate(total, axis=1)).max(axis=1)


def places(block: Items, words: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of text, item and region (in half item lengths) where a text holds a seed of an item."""
    place, text = sequences(words, bounds)
    hit, seed = block.find(shingles(words, SEED_WORDS)[place])
    first, until = np.searchsorted(block.seed, seed), np.searchsorted(block.seed, seed, "right")
    total, size = np.cumsum(until - first), np.diff(block.bounds)
    start = 0
    while start < len(hit):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + PLACES, "right")))
        many = (until - first)[start:stop]
        use = np.repeat(first[start:stop] - np.cumsum(many) + many, many) + np.arange(many.sum())
        at, item = np.repeat(hit[start:stop], many), block.item[use]
        region = (place[at] - block.at[use] - bounds[text[at]]) // np.maximum(size[item] // 2, 1)
        order = np.lexsort((region, item, text[at]))
        found = np.stack([text[at], item, region])[:, order]
        yield found[:, np.concatenate([[True], (found[:, 1:] != found[:, :-1]).any(axis=0)])]
        start = stop


def compare(block: Items, words: np.ndarray, bounds: np.ndarray, min_score: float) -> Iterator[tuple]:
    """(document, item, score, last word) for the documents of a slice that hold an item of the block."""
    size = np.diff(block.bounds)
    for found in places(block, words, bounds):
        text, item, region = found[:, np.argsort(size[found[1]], kind="stable")]
        while len(text):
            longest = size[item[:max(1, min(len(item), CELLS // (3 * int(size[item[0]]) + 1)))]].max()
            some = max(1, int(CELLS // (24 * longest + 1)))
            t, i, r = text[:some], item[:some], region[:some]
            text, item, region = text[some:], item[some:], region[some:]
            longest = int(size[i].max())
            at = bounds[t] + (r - 1) * np.maximum(size[i] // 2, 1)
            spot = at[:, None] + np.arange(3 * longest)
            inside = (spot >= bounds[t][:, None]) & (spot < np.minimum(bounds[t + 1], at + 3 * size[i] + 3)[:, None])
            near = np.where(inside, words[np.clip(spot, 0, len(words) - 1)], np.uint64(1))
            own = block.bounds[i][:, None] + np.arange(longest)
            want = np.where(own < block.bounds[i + 1][:, None], block.words[np.minimum(own, len(block.words) - 1)], np.uint64(0))
            able = np.flatnonzero(reachable(want, near) >= min_score * size[i])
            best, last = align(want[able], near[able])
            score = best / size[i[able]]
            for k in np.flatnonzero(score >= min_score):
                of = able[k]
                yield int(t[of]), int(i[of]), float(score[k]), int(at[of] + last[k] - 1 - bounds[t[of]])


def find_items(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """doc_id, item_id, score (up to 1) and last_word of the best copy of an item in a document.

    Null and empty texts hold nothing; items of fewer than three words have no seeds and are never
    found.  Repeated documents and items are reported once for each doc_id and item_id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = -(-items.count() // ITEMS)
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, last_word long")
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        if rows:
            block = Items.of([-1 if r.item_id is None else r.item_id for r in rows], [r.text for r in rows])
            found = found.union(_find_block(texts, block, min_score))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("best")).select(
        "doc_id", "item_id", "best.*")


def _find_block(texts: DataFrame, block: Items, min_score: float) -> DataFrame:
    whole = texts.sparkSession.sparkContext.broadcast(astuple(block))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*whole.value)
        for batch in batches:
            for part in slices(batch.column("text")):
                finds = list(compare(items, *word_keys(part), min_score))
                if finds:
                    doc, item, score, last = map(np.array, zip(*finds))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(doc + part.first_row)), pa.array(items.ids[item]),
                         pa.array(score), pa.array(last)], ["doc_id", "item_id", "score", "last_word"])

    return texts.mapInArrow(find, "doc_id long, item_id long, score double, last_word long")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay, whatever their names.

    Rows with the doc_id of a leaked document go with it; null texts and rows without a doc_id stay.
    """
    leaked = find_items(docs, benchmark, min_score).select(F.col("doc_id").alias("leaked")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("key"))
    return rows.join(leaked, F.col("key") == F.col("leaked"), "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
