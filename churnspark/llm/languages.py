"""Languages of the words in a text, also where a text switches between them.

A linear-chain conditional random field labels stretches of up to 64 words.  A word is known by the
three-byte sequences in it (those with white space are its affixes) and by itself (the lexicon),
all hashed into tables of fixed size; transitions between labels are learned too.  The chain is
trained on stretches put together from texts of known language, so that it sees switches.  A text's
language is the one with the largest share of its words by their marginal probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.expressions import let
from churnspark.llm.words import SPACES, Slice, forget_powers, slices
from churnspark.sources.tables import read_table

STRETCH = 64
BITS = 18
SAMPLE = 16_000  # stretches of text that a model is fitted on
SAMPLE_CHARS = 500  # of such a stretch
STEPS = 400
BATCH = 96  # stretches
HELD_OUT = "pmod(crc32(coalesce(cast(doc_id as string), '')), 3) = 1"

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[SPACES] = 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Chain:
    labels: list[str]
    grams: np.ndarray  # scores by three-byte sequence and label
    lexicon: np.ndarray  # scores by word and label
    turns: np.ndarray  # scores of one label after another


def word_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequence at every byte (from the one before it), the words' bounds, lexicon places, and letters."""
    start, end = part.words()
    plain = np.full(len(part.data) + 2, 32, np.uint32)
    plain[1:-1] = _PLAIN[part.data]
    left, right = plain[:-2].copy(), plain[2:].copy()
    left[part.bounds[:-1][part.bounds[:-1] < len(left)]] = 32
    right[part.bounds[1:][part.bounds[1:] > 0] - 1] = 32
    code = left << np.uint32(16) | plain[1:-1] << np.uint32(8) | right
    gram = (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    word = (part.hashes(start, end, lower=True) >> np.uint64(64 - BITS)).astype(np.int64)
    letters = np.concatenate([[0], np.cumsum(_LETTER[part.data])])
    return gram, np.stack([start, end]), word, letters[end] > letters[start]


def emissions(chain: Chain, gram: np.ndarray, bounds: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Score of every word and label."""
    found = chain.lexicon[word].astype(np.float64)
    for k in range(len(chain.labels)):
        sums = np.concatenate([[0.0], np.cumsum(chain.grams[gram, k], dtype=np.float64)])
        found[:, k] += sums[bounds[1]] - sums[bounds[0]]
    return found


def marginals(scores: np.ndarray, turns: np.ndarray, real: np.ndarray,
              count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: probabilities of labels (stretch, word, label), and with ``count`` expected turns.

    ``real`` marks the words of a stretch; the rest fill it up and have no effect.
    """
    own = np.exp(np.clip(scores - scores.max(axis=2, keepdims=True), -50, 0))
    own[~real] = 1
    step, n = np.exp(turns - turns.max()), scores.shape[1]
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0]
    for t in range(n):
        if t:
            ahead[:, t] = (ahead[:, t - 1] @ step) * own[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(n - 2, -1, -1):
        last = np.where(real[:, t + 1, None], (own[:, t + 1] * back[:, t + 1]) @ step.T, 1)
        back[:, t] = last / last.sum(axis=1, keepdims=True)
    both = ahead * back
    expected = np.zeros_like(step)
    if count:
        pair = ahead[:, :-1, :, None] * step * (own[:, 1:] * back[:, 1:])[:, :, None, :]
        expected = (pair / pair.sum(axis=(2, 3), keepdims=True))[real[:, 1:]].sum(axis=0)
    return both / both.sum(axis=2, keepdims=True), expected


def fit(texts: list[str], labels: list[str]) -> Chain:
    """Train a chain on texts of one language each, by stochastic gradient steps on the likelihood."""
    names = sorted(set(labels))
    chain = Chain(names, np.zeros((1 << BITS, len(names)), np.float32), np.zeros((1 << BITS, len(names)), np.float32),
                  np.zeros((len(names), len(names))))
    parts = [(part.first_row, part, *word_features(part)) for part in slices(pa.array(texts, pa.string()), 64 << 20)]
    forget_powers()  # else the tables of so large a slice would go to the tasks with the functions
    if not names or not parts:
        return chain
    _, part, gram, bounds, word, letters = parts[0]
    text = np.searchsorted(part.first_word(bounds[0]), np.arange(len(word)), "right") - 1
    truth = np.array([names.index(x) for x in labels])[text]
    use = np.flatnonzero(letters)
    if not len(use):
        return chain
    random = np.random.default_rng(5)
    of_label = [x for x in (use[truth[use] == k] for k in range(len(names))) if len(x)]
    rate = [np.full(x.shape, 1e-2) for x in (chain.grams, chain.lexicon, chain.turns)]
    for _ in range(STEPS):
        spans = []
        while sum(map(len, spans)) < BATCH * STRETCH:
            pool = of_label[random.integers(len(of_label))]
            at = random.integers(len(pool))
            spans.append(pool[at:at + random.integers(4, 48)])
        pick = np.concatenate(spans)[:BATCH * STRETCH]
        scores = emissions_at(chain, gram, bounds[:, pick], word[pick])
        right = truth[pick].reshape(BATCH, STRETCH)
        sure, turns = marginals(scores.reshape(BATCH, STRETCH, -1), chain.turns, np.ones((BATCH, STRETCH), bool), count=True)
        error = (np.eye(len(names))[right] - sure).reshape(len(pick), -1)
        size = bounds[1, pick] - bounds[0, pick]
        place = gram[np.repeat(bounds[0, pick] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        seen = np.zeros_like(turns)
        np.add.at(seen, (right[:, :-1].ravel(), right[:, 1:].ravel()), 1)
        for table, square, index, value in ((chain.grams, rate[0], place, np.repeat(error, size, axis=0)),
                                            (chain.lexicon, rate[1], word[pick], error)):
            at, inverse = np.unique(index, return_inverse=True)
            slope = np.stack([np.bincount(inverse, value[:, k], len(at)) for k in range(len(names))], axis=1)
            square[at] += slope ** 2
            table[at] += 0.1 * slope / np.sqrt(square[at])
        rate[2] += (seen - turns) ** 2
        chain.turns += 0.1 * (seen - turns) / np.sqrt(rate[2])
    return chain


def emissions_at(chain: Chain, gram: np.ndarray, bounds: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Scores of some words only."""
    size = bounds[1] - bounds[0]
    until = np.cumsum(size)
    place = gram[np.repeat(bounds[0] - until + size, size) + np.arange(until[-1])]
    return chain.lexicon[word] + np.add.reduceat(chain.grams[place].astype(np.float64), until - size, axis=0)


def label_texts(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, lang_pred and score (share of the words) of every text.

    Texts without letters, null and empty ones among them, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(astuple(chain))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Chain(*shared.value)
        for batch in batches:
            names, shares = [], []
            for part in slices(batch.column("text")):
                gram, bounds, word, letters = word_features(part)
                scores = emissions(known, gram, bounds, word)
                scores[~letters] = 0
                first = part.first_word(bounds[0])
                pieces = -(-np.diff(first) // STRETCH)
                text = np.repeat(np.arange(part.rows), pieces)
                begin = first[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                spot = begin[:, None] + np.arange(STRETCH)
                real = spot < first[text + 1][:, None]
                total = np.zeros((part.rows, len(known.labels)))
                if len(text) and len(known.labels):
                    sure, _ = marginals(scores[np.minimum(spot, len(scores) - 1)], known.turns, real)
                    counted = real & letters[np.minimum(spot, len(scores) - 1)]
                    np.add.at(total, text, (sure * counted[:, :, None]).sum(axis=1))
                for row, own in enumerate(total):
                    plain = part.data[part.bounds[row]:part.bounds[row + 1]]
                    some = own.sum() > 0 and (((plain | 32) - 97 < 26).any() or any(map(str.isalpha, plain.tobytes().decode())))
                    names.append(known.labels[int(own.argmax())] if some else "und")
                    shares.append(min(1.0, float(own.max() / own.sum())) if some else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, lang_pred string, score double")


def sample(docs: DataFrame, size: int = SAMPLE) -> tuple[list[str], list[str]]:
    """About ``size`` stretches of text and their languages, as many of each language where it has them.

    Stretches of all texts are drawn alike, by a hash, so only those drawn leave their task.
    """
    known = docs.where("lang is not null and text is not null")
    there = {r.lang: r.n for r in known.groupBy("lang").agg(F.sum(1 + F.floor(F.length("text") / SAMPLE_CHARS)).alias("n")).collect()}
    if not there:
        return [], []
    share = F.create_map(*(x for name, n in there.items() for x in (F.lit(name), F.lit(min(1.0, size / len(there) / n)))))
    # the length and the language's share are found once a text, not once a stretch
    drawn = let(F.struct(F.length("text").alias("size"), (share[F.col("lang")] * (1 << 30)).alias("most")), lambda x: F.filter(
        F.sequence(F.lit(0), F.floor(x["size"] / SAMPLE_CHARS).cast("int")),
        lambda k: F.pmod(F.xxhash64("doc_id", x["size"], k), F.lit(1 << 30)) < x["most"]))
    part = F.substring("text", F.col("place") * SAMPLE_CHARS + 1, F.lit(SAMPLE_CHARS))
    cut = F.when(F.length("text") > SAMPLE_CHARS, F.regexp_replace(part, r"^\S+\s|\s\S+$", "")).otherwise(part)
    rows = known.select("lang", "text", F.explode(drawn).alias("place")).select(cut.alias("text"), "lang").collect()
    return [r.text for r in rows], [r.lang for r in rows]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from a sample of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit(*sample(docs.where(f"not ({HELD_OUT})")))
    return label_texts(docs, chain).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")
