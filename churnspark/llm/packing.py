"""Packing documents into training sequences of a fixed number of tokens (minimum bin slack).

Every document becomes token ids plus an end id.  Only documents longer than a sequence are cut,
into whole sequences after a shorter first piece.  A sequence is then the fullest combination of
the piece lengths still available, found by subset sums kept as bits of one integer.  The plan
works on the count of pieces per length, at most ``capacity`` numbers however many documents there
are, and repeats a combination as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnspark.llm.tokens import encoded, tokenizer_json
from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table

CAPACITY = 2048
PIECES_PER_GROUP = 500_000


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32 (and ids).

    Null and empty texts have one piece that holds only the end id.  ``ids`` are little-endian
    unsigned 32-bit integers, as are the bytes under the checksum.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, bounds in encoded(batch.column("text"), shared.value):
                total = np.diff(bounds) + 1
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = total - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                ids = np.append(np.insert(ids, bounds[1:-1], end_id), end_id).astype("<u4")
                at = (bounds[:-1] + np.arange(len(total)))[doc] + start
                body = memoryview(ids.tobytes())
                parts = [body[4 * a:4 * b] for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = [batch.column("doc_id").take(pa.array(doc + row)), pa.array(piece.astype(np.int32)),
                           pa.array(start), pa.array(length), pa.array([zlib.crc32(x) for x in parts], pa.int64())]
                if with_ids:
                    columns.append(pa.array(map(bytes, parts), pa.binary()))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the largest sum that fits into ``room``."""
    full, sums, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & full
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    chosen, left = Counter(), sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] += 1
            left -= length
    return chosen


def fill_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, copies a sequence, first sequence, offset), sorted by length and rank.

    Each step takes the longest piece left with the fullest combination for the rest of its
    sequence, for as many sequences as the counts allow.
    """
    counts, used, rows, sequence = dict(counts), Counter(), [], 0
    for longest in sorted(counts, reverse=True):
        while counts[longest]:
            counts[longest] -= 1
            chosen = fullest(counts, capacity - longest)
            counts[longest] += 1
            chosen[longest] += 1
            times = min(counts[x] // n for x, n in chosen.items())
            offset = 0
            for length, n in sorted(chosen.items(), reverse=True):
                rows.append((length, used[length], n, sequence, offset))
                used[length] += n * times
                counts[length] -= n * times
                offset += n * length
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and the gapless offset in it.

    ``pieces`` must be a stored table, as it is read more than once.  An empty table stays empty.
    """
    groups = 1 + pieces.count() // PIECES_PER_GROUP
    pieces = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(16 * groups)))
    sizes = pieces.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = reliable_checkpoint(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = fill_plan(counts, capacity)
    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("_rank", F.row_number().over(order))
              .join(sizes.drop("_n"), ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))
              .drop("_salt", "_before"))
    keys = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(x), np.int64) for x in ("length", "_rank"))
            _, first, copies, sequence, offset = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            turn, slot = np.divmod(rank - first, copies)
            kept = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequence + turn), pa.array(offset + slot * length)],
                [*kept, "sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None,
                   tokenizer: str = "byte_bpe_50k.json", capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer_json(tokenizer, tokenizer_folder), capacity)
    return pack(reliable_checkpoint(pieces), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
