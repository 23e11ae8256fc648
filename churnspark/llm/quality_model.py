"""Quality scores: ridge regression on random Fourier features of document statistics, then calibrated.

The features approximate a Gaussian kernel.  Each partition adds up its part of the normal
equations, so fitting moves a matrix of fixed size, not documents.  Scores are calibrated with
isotonic regression on counts of labels per score bin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.words import slices
from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table

FEATURES = 256
WIDTH = 2.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
BINS = 512
FIT_TASKS = 64  # each sends one matrix
HELD_OUT = "pmod(crc32(coalesce(cast(doc_id as string), '')), 3) = 1"
STATISTICS = ("log_words", "word_length", "upper", "digits", "symbols", "marks", "alone", "repeats", "line_words")


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and stats (in the order of STATISTICS) of every text; null and empty texts have zeros."""
    groups = [range(65, 91), range(48, 58), map(ord, "#*$%&|<>"), map(ord, "!?.,;:")]
    tables = np.zeros((len(groups), 256), bool)
    for table, group in zip(tables, groups):
        table[list(group)] = True

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((0, len(STATISTICS)))]
            for part in slices(batch.column("text")):
                start, end = part.words()
                keys, first = part.hashes(start, end), part.first_word(start)

                def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

                words, size = np.diff(first), np.diff(part.bounds)
                same = np.concatenate([[False], keys[1:] == keys[:-1]])[:len(keys)]
                same[first[:-1][first[:-1] < len(keys)]] = False  # the word before a text's first is another text's
                lines = per_text(part.data == 10, part.bounds) + 1
                n, chars = np.maximum(words, 1), np.maximum(size, 1)
                rows.append(np.stack([
                    np.log1p(words), per_text(end - start, first) / n,
                    *(per_text(table[part.data], part.bounds) / chars for table in tables),
                    per_text(end - start == 1, first) / n, per_text(same, first) / n, np.log1p(words / lines)], axis=1))
            flat = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), flat.shape[1])
                 .cast(pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, stats array<double>")


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of the ridge regression
    bins: np.ndarray  # raw scores
    levels: np.ndarray  # and the calibrated score there

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return features(stats, self.mean, self.scale) @ self.weights


def features(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of the standardized statistics, and a constant."""
    random = np.random.default_rng(7)
    turn = random.normal(0, 1 / WIDTH, (stats.shape[1], FEATURES))
    shift = random.uniform(0, 2 * np.pi, FEATURES)
    near = np.clip((stats - mean) / scale, -8, 8)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(near @ turn + shift), np.ones((len(stats), 1))])


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


def isotonic(level: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest rising steps to ``level`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for y, w in zip(level, weight):
        blocks.append([y, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            y2, w2, n2 = blocks.pop()
            y1, w1, n1 = blocks[-1]
            blocks[-1] = [(y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit(labelled: DataFrame) -> Model:
    """A model of ``label`` (0 or 1) given ``stats``, from all rows of a stored table.

    With no rows, every score is one half.
    """
    sums = labelled.select(*(f(F.col("stats")[k]).alias(f"{name}{k}") for k in range(len(STATISTICS))
                             for name, f in (("mean", F.avg), ("scale", F.stddev_pop)))).first()
    width = FEATURES + 1
    if sums["mean0"] is None:
        zero = np.zeros(len(STATISTICS))
        return Model(zero, zero + 1, np.zeros(width), np.zeros(1), np.full(1, 0.5))
    mean = np.array([sums[f"mean{k}"] for k in range(len(STATISTICS))])
    scale = np.maximum([sums[f"scale{k}"] for k in range(len(STATISTICS))], 1e-6)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            x, y = features(matrix(batch.column("stats")), mean, scale), batch.column("label").to_numpy()
            total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (labelled.coalesce(FIT_TASKS).mapInArrow(add, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(width * (width + 1))
    total[cells["cell"]] = cells["value"]
    total = total.reshape(width, width + 1)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * total[-1, -2] / width * np.eye(width), total[:, -1])
    model = Model(mean, scale, weights, np.zeros(1), np.full(1, 0.5))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.clip((model.raw(matrix(batch.column("stats"))) + 0.5) / 2 * BINS, 0, BINS - 1)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), batch.column("label")], ["bin", "label"])

    seen = (labelled.mapInArrow(judge, "bin long, label double").groupBy("bin")
            .agg(F.avg("label").alias("level"), F.count("*").alias("n")).toPandas().sort_values("bin"))
    model.bins = (seen["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5
    model.levels = isotonic(seen["level"].to_numpy(), seen["n"].to_numpy())
    return model


def score(measured: DataFrame, model: Model) -> DataFrame:
    """doc_id and calibrated score of every row with stats."""
    shared = measured.sparkSession.sparkContext.broadcast(astuple(model))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*shared.value)
        for batch in batches:
            level = np.interp(known.raw(matrix(batch.column("stats"))), known.bins, known.levels)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(level, 0, 1))], ["doc_id", "score"])

    return measured.mapInArrow(apply, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those that are not held out."""
    measured = reliable_checkpoint(statistics(read_table(spark, data_dir, "documents")))
    labels = read_table(spark, data_dir, "labels").where("quality is not null").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))
    labelled = reliable_checkpoint(measured.where(f"not ({HELD_OUT})").join(labels, "doc_id").select("stats", "label"))
    return score(measured, fit(labelled)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
