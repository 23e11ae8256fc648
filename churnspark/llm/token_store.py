"""Token ids in files: byte or bit planes of fixed-size id blocks, each compressed on its own.

A store is a Parquet table written through Spark's commit protocol, so a lost task leaves nothing
behind.  A row is a chunk of whole documents.  Its ids are cut into blocks; the bytes (or bits) of
equal weight in a block are gathered into a plane, and every plane is compressed with zstandard.
The row is also the chunk's index: document keys, their token counts, and the size of every plane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnspark.llm.tokens import encoded, tokenizer_json
from churnspark.session import fresh_store_path
from churnspark.sources.tables import read_table

BLOCK = 1 << 16
CHUNK_SCHEMA = ("part int, chunk long, n_ids long, doc_ids array<long>, counts array<long>, "
                "bits boolean, plane_bytes array<int>, planes binary")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of one block, lowest weight first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4))
    if bits:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0)
    return [x.tobytes() for x in planes.T]


def from_planes(planes: list[bytes], size: int, bits: bool = False) -> np.ndarray:
    """The block of ``size`` ids that ``to_planes`` took apart."""
    stacked = np.stack([np.frombuffer(x, np.uint8) for x in planes], axis=1)
    if bits:
        stacked = np.packbits(np.unpackbits(stacked, axis=0, count=size), axis=1, bitorder="little")
    return np.ascontiguousarray(stacked).view("<u4").ravel()


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int = 1, bits: bool = False,
                      block: int = BLOCK) -> None:
    """Encode every text (null: empty), append ``end_id``, and store the ids in order of doc_id.

    Rows with equal doc_id follow each other in an order fixed by their text; null keys come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, pack = TaskContext.get().partitionId(), 0, zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for row, ids, bounds in encoded(batch.column("text"), shared.value):
                ids = np.append(np.insert(ids, bounds[1:-1], end_id), end_id)
                planes = [pack.compress(x) for k in range(0, len(ids), block)
                          for x in to_planes(ids[k:k + block], bits)]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "chunk": chunk, "n_ids": len(ids),
                    "doc_ids": batch.column("doc_id")[row:row + len(bounds) - 1].to_pylist(),
                    "counts": np.diff(bounds) + 1, "bits": bits,
                    "plane_bytes": [len(x) for x in planes], "planes": b"".join(planes)}], written)
                chunk += 1

    written = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("n_ids", pa.int64()),
                         ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("bits", pa.bool_()),
                         ("plane_bytes", pa.list_(pa.int32())), ("planes", pa.binary())])
    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(path))


def read_token_store(spark: SparkSession, path: str, block: int = BLOCK) -> DataFrame:
    """Documents of a store: doc_id, part, chunk, place (ids before it in the chunk), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers, end id included.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                head = {n: batch.column(n)[row] for n in batch.schema.names}
                body, at, planes = memoryview(head["planes"].as_buffer()), 0, []
                for size in head["plane_bytes"].as_py():
                    planes.append(unpack.decompress(body[at:at + size]))
                    at += size
                total, bits = head["n_ids"].as_py(), head["bits"].as_py()
                each = 32 if bits else 4
                ids = np.concatenate([from_planes(planes[each * k:each * (k + 1)], min(block, total - k * block), bits)
                                      for k in range(len(planes) // each)])
                counts = np.asarray(head["counts"].values, np.int64)
                until = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [head["doc_ids"].values, pa.array(np.full(len(counts), head["part"].as_py(), np.int32)),
                     pa.array(np.full(len(counts), head["chunk"].as_py())), pa.array(until[:-1]), pa.array(counts),
                     pa.Array.from_buffers(pa.binary(), len(counts), [
                         None, pa.py_buffer((4 * until).astype(np.int32)), pa.py_buffer(ids.tobytes())])],
                    ["doc_id", "part", "chunk", "place", "n_tokens", "ids"])

    return spark.read.schema(CHUNK_SCHEMA).parquet(path).mapInArrow(
        read, "doc_id long, part int, chunk long, place long, n_tokens long, ids binary")


def chunk_starts(spark: SparkSession, path: str) -> DataFrame:
    """part, chunk and the number of ids in the store before that chunk, from the index alone."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path).select("part", "chunk", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (chunks.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
            .select("part", "chunk", (F.col("base") + F.col("inside")).alias("chunk_start")))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and report every document's place and checksum."""
    path = fresh_store_path(spark, "token-store")
    write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_json("word_bpe_49k.json"))
    found = read_token_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return found.join(chunk_starts(spark, path), ["part", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
