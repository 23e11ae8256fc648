"""Exact Jaccard join of documents in the metric space of their shingle sets.

Jaccard distance is a metric, so a distance to a pivot bounds the distance between two documents.
Unrelated texts lie at a distance of almost 1 from every pivot, where that bound separates nothing,
so regions are opened only around documents that may be close at all:

* A set is cut into blocks by hash.  Two sets within the limit differ in fewer shingles than there
  are blocks, so they agree on a whole block; documents that share a block form a region.
  Some spare blocks let every set leave its most crowded regions.
* Copies of one text share most of their blocks, so they meet in many regions that differ by a few
  members.  Regions with the same first pivot become one where that leaves fewer pairs.
* A region's pivot is compared with all its members; those within the limit are linked.  The first
  pivot is the member with the most shared blocks, as the source of edited copies has.
* Many edited copies lie just beyond the limit from their source, so they share its blocks but not its
  component.  Members of regions that still lie in several components form new regions around their
  rarest shingles: two sets within the limit share one of those, while the rarest shingles of such a
  copy are its own edits.
* A new region that still lies in several components after its first pivot is joined again without
  it.  The members closest to the last first pivot are the next ones, and a member is compared with one
  only if their distances to that pivot, or the bounds known of them, may differ by no more than the
  limit (the window that the triangle inequality leaves).
* Two more bounds keep pairs from being compared: the sizes of the sets, which are their distances to
  the empty set, and the parities of the sets over fixed subsets of all shingles.  Parities that
  grow with the set rule out almost every pair beyond the limit, so whole sets travel only for pairs
  that are close to it or within.

So no region lists its pairs, and links between all different texts count.  Equal sets are one
node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnspark.llm.components import components
from churnspark.llm.expressions import row_key
from churnspark.llm.words import mix, shingles, slices
from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table

GROWTH = 1.4  # between the size classes; at least 1 / similarity
SPARE = 4  # a set has a spare block for every so many shingles that may differ
ROWS = 500  # whose shingles a task holds together
ANY_SIZE = 1 << 62  # for members of regions that don't bound the other's size
FIRST_PIVOTS, MORE_PIVOTS = 1, 32  # of a region, and times as many in every further round


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of ``size`` words) for every text.

    A-Z count as a-z.  A text with fewer words is one shingle, one without words has none.
    """
    for part in slices(texts):
        start, end = part.words()
        keys = part.hashes(start, end, lower=True)
        bounds = part.first_word(start).tolist()
        joined = shingles(keys, size)
        for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b - a >= size:
                own = np.unique(joined[a:b - size + 1])
            else:
                own = shingles(keys[a:b], b - a)[:1] if b > a else keys[:0]
            yield part.first_row + row, own


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows, as a text's shingles and blocks take many times its own memory."""
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS):
            yield batch.slice(row, ROWS)


def block_keys(own: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of a set, and how many of them it can do without.

    Two different sets whose similarity is ``percent`` or more share more hashes than either of them
    can do without.

    Sets of sizes m and n within the limit differ in at most (m + n) * (100 - p) / (100 + p)
    shingles.  Sets of a size class are cut into more blocks than that, plus some spare ones, as
    equal blocks that are empty say nothing; a set can do without the spare ones that aren't empty.  A
    set with more empty blocks than spare ones also gives its smallest hashes, as many as one of them
    must be shared.  A set near the upper end of its class joins the next class too.
    """
    size, found, extra = len(own), [], []
    limit = 1.0
    while limit < size:
        limit = max(limit * GROWTH, limit + 1)
    classes = [limit] + ([max(limit * GROWTH, limit + 1)] if size * 100 / percent >= int(limit) + 1 else [])
    for limit in classes:
        upper = int(limit)
        differ = 2 * upper * (100 - percent) // (100 + percent)
        if not differ:
            continue
        spare = 2 + differ // SPARE
        blocks = differ + 1 + spare
        block = ((own >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        label = block[first] + np.uint64(upper << 20)
        found.append(mix(np.add.reduceat(mix(own + label.repeat(np.diff(np.append(first, size)))), first) ^ label))
        extra.append(max(0, spare - blocks + len(first)))
        if blocks - len(first) > spare:
            found.append(mix(own[:size - -(-percent * size // 100) + 1] ^ np.uint64(upper << 20 | 1 << 60)))
    return (np.concatenate(found), min(extra)) if found else (own[:0], 0)


def parities(own: np.ndarray, subsets: int = 256) -> np.ndarray:
    """For each of ``subsets`` parts of all shingles, whether the set holds an odd number of its members.

    A shingle that only one of two sets has changes one bit, so sets differ in at least as many
    shingles as their parities do in bits.  ``subsets`` is a power of two from 64 up.
    """
    part = (own & np.uint64(subsets - 1)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=subsets) & 1).view(np.uint64)


def own_parities(own: np.ndarray) -> np.ndarray:
    """Parities over two to four times as many subsets as the set has shingles."""
    return parities(own, 64 << max(0, (len(own) - 1) // 32).bit_length())


def bits_apart(one: str, other: str) -> Column:
    """In how many bits two columns of parities differ; 0 if one is over twice as long as the other."""
    def as_long_as(name: str, least: str) -> Column:
        half = (F.size(name) / 2).cast("int")
        folded = F.zip_with(F.slice(name, 1, half), F.slice(name, half + 1, half), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(name) > F.size(least), folded).otherwise(F.col(name))

    bits = F.zip_with(as_long_as(one, other), as_long_as(other, one), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long")


def _lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of 64-bit hashes."""
    sizes = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(flat))


def node_of(own: np.ndarray) -> int | None:
    """A hash of the whole set."""
    return int(mix(mix(own).sum(keepdims=True)).view(np.int64)[0]) if len(own) else None


def nodes(docs: DataFrame, size: int) -> DataFrame:
    """key (of the row), doc_id, n_shingles, node (hash of the set; null if empty) and parities of every row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            count, node, parity, parity_long = [], [], [], []
            for _, own in shingle_sets(batch.column("text"), size):
                count.append(len(own))
                node.append(node_of(own))
                parity.append(parities(own))
                parity_long.append(own_parities(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(node, pa.int64()),
                 _lists(parity), _lists(parity_long)],
                ["key", "doc_id", "n_shingles", "node", "parity", "parity_long"])

    return docs.select(row_key("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "key long, doc_id long, n_shingles long, node long, parity array<long>, parity_long array<long>")


def regions(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(region, node, extra) for the blocks of every set; a task gives those of equal sets once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in parts(batches):
            keys, names, extra = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for _, own in shingle_sets(batch.column("text"), size):
                node = node_of(own)
                if node is not None and node not in seen:
                    seen.add(node)
                    found, without = block_keys(own, percent)
                    keys.append(found)
                    names.append(np.full(len(found), node))
                    extra.append(np.full(len(found), without, np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(names)), pa.array(np.concatenate(extra))],
                ["region", "node", "extra"])

    return docs.select("text").mapInArrow(read, "region long, node long, extra int")


def members_of_regions(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(region, node) of the regions with several documents, without the most crowded ones that a set can do without.

    Those hold what unrelated documents quote alike.  Of the regions that two close sets share, the least
    crowded one stays for both, as each shares more than it leaves.
    """
    # the blocks are many times as many as the documents: found twice rather than stored
    rows = regions(docs, size, percent)
    crowded = reliable_checkpoint(rows.groupBy("region").agg(F.count("*").alias("n")).where("n > 1"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "region"))
    return (rows.join(crowded, "region").distinct().withColumn("place", place).where("place > extra")
            .select("region", "node"))


def united(members: DataFrame) -> DataFrame:
    """``members`` with the regions of one first pivot as one region, unless that makes more pairs than they had."""
    first = members.groupBy("region").agg(F.min(F.struct("rank", "node")).alias("first"), F.count("*").alias("n"))
    named = members.join(first.select("region", F.col("first.node").alias("first"), "n"), "region")
    fewer = (named.groupBy("first", "node").agg(F.sum("n").alias("pairs")).groupBy("first")
             .agg(F.count("*").alias("n_all"), F.sum("pairs").alias("pairs")).where("n_all * n_all <= pairs")
             .select("first", F.col("first").alias("union")))
    return (named.join(fewer, "first", "left").withColumn("region", F.coalesce("union", "region"))
            .select(*members.columns).dropDuplicates(["region", "node"]))


def different(members: DataFrame, *order: str) -> DataFrame:
    """The regions with several members; of those with the same members the first by ``order``."""
    return (members.groupBy(*order).agg(F.count("*").alias("n"), F.min("node").alias("least"),
                                        F.bit_xor(F.xxhash64("node")).alias("all"))
            .where("n > 1").groupBy("n", "least", "all").agg(F.min(F.struct(*order)).alias("first")).select("first.region"))


def rare_regions(sets: DataFrame, percent: int) -> DataFrame:
    """(region, node, most) for the rarest shingles of every set (node, own) that others hold too.

    All sets are sorted alike, from the rarest shingle to the commonest.  If a shingle is the first that
    two sets share, they share no more than either has from there on, so for each there is a largest
    size of the other, ``most``, at which they can be within the limit.  Two such sets always meet in the
    region of that shingle, where the larger size is within the ``most`` of the smaller set.
    """
    cells = sets.select("node", F.size("own").alias("size"), F.explode("own").alias("region"))
    held = cells.groupBy("region").agg(F.count("*").alias("held")).where("held > 1")
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("held"), F.desc("region")))
    rare = reliable_checkpoint(
        cells.join(held, "region").withColumn("most", F.floor(left * (100 + percent) / percent) - F.col("size"))
        .where(f"100 * most >= {percent} * size").select("held", "region", "node", "size", "most"))
    # of regions with the same members the rarest shingle leaves every member the largest bound
    return reliable_checkpoint(rare.join(different(rare, "held", "region"), "region").select("region", "node", "most"))


def ranked(members: DataFrame, one: DataFrame) -> DataFrame:
    """node, rank (the lower, the more regions it is in), n_shingles and parity of all members."""
    return members.groupBy("node").agg((-F.count("*")).cast("double").alias("rank")).join(
        one.select("node", "n_shingles", "parity"), "node")


def unfinished(members: DataFrame, count: int) -> DataFrame:
    """The regions that lie in several components and had more than ``count`` possible pivots, so that pairs are left."""
    return (members.groupBy("region").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n"),
                                          F.count_if(F.col("most") >= F.col("n_shingles")).alias("able"))
            .where((F.col("a") != F.col("b")) & (F.col("n") > count + 1) & (F.col("able") > count)).select("region"))


def bounded(pairs: DataFrame, one: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with low, the least distance that their parities allow, and maybe: whether they may link."""
    sizes = one.select("node", "n_shingles", "parity_long")
    other = one.select(F.col("node").alias("pivot"), F.col("n_shingles").alias("n_other"), F.col("parity_long").alias("other"))
    both = F.col("n_shingles") + F.col("n_other")
    return (pairs.join(sizes, "node").join(other, "pivot").withColumn("bits", bits_apart("parity_long", "other"))
            .select(*pairs.columns, (2 * F.col("bits") / (both + F.col("bits"))).alias("low"),
                    (F.col("bits") * (100 + percent) <= both * (100 - percent)).alias("maybe")))


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (node, pivot and more) with shared and total, the sizes of intersection and union."""
    other = sets.select(F.col("node").alias("pivot"), F.col("own").alias("other"))
    return (pairs.join(sets, "node").join(other, "pivot")
            .withColumn("shared", F.size(F.array_intersect("own", "other")))
            .withColumn("total", F.size("own") + F.size("other") - F.col("shared")).drop("own", "other"))


def sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, own) with the shingle set of every wanted (key, node)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            own = _lists([x for _, x in shingle_sets(batch.column("text"), size)])
            yield pa.RecordBatch.from_arrays([batch.column("node"), own], ["node", "own"])

    texts = docs.select(row_key("doc_id", "text").alias("key"), "text").join(wanted, "key").select("node", "text")
    return texts.mapInArrow(read, "node long, own array<long>").dropDuplicates(["node"])


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` hundredths.  Null, empty and wordless texts link with nothing.  ``doc_id`` is
    expected to be unique; rows that repeat it with one text are one node, and rows without it
    belong to their group without naming it.
    """
    all_nodes = reliable_checkpoint(nodes(docs, size))
    one = reliable_checkpoint(all_nodes.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key"),
        *[F.first(c).alias(c) for c in ("n_shingles", "parity", "parity_long")]))
    members = reliable_checkpoint(members_of_regions(docs, size, percent))
    # close documents share many blocks: of the regions with the same members one is enough
    shared = ranked(members, one)
    members = reliable_checkpoint(members.join(reliable_checkpoint(different(members, "region")), "region").join(shared, "node"))
    unknown = {"low": F.lit(None).cast("double"), "high": F.lit(None).cast("double")}
    members = reliable_checkpoint(united(members).withColumns(
        {"most": F.lit(ANY_SIZE).cast("long"), "component": F.col("node"), **unknown}))
    merges = []  # of every round: the components that became part of another
    window, count, rare = 1 - percent / 100 + 1e-9, FIRST_PIVOTS, False
    while not members.isEmpty():
        place = F.row_number().over(Window.partitionBy("region").orderBy("rank", "node"))
        # of two close sets the smaller one can be a pivot in the region of the first shingle that they share
        pivots = members.where("most >= n_shingles").withColumn("place", place).where(F.col("place") <= count).select(
            "region", "place", F.col("node").alias("pivot"), F.col("low").alias("pivot_low"), F.col("high").alias("pivot_high"),
            F.col("component").alias("pivot_component"), F.col("n_shingles").alias("pivot_size"),
            F.col("most").alias("pivot_most"), F.col("parity").alias("pivot_parity"))
        near = F.coalesce((F.col("low") - F.col("pivot_high") <= window)
                          & (F.col("pivot_low") - F.col("high") <= window), F.lit(True))
        differ = F.greatest(bits_apart("parity", "pivot_parity"), F.abs(F.col("n_shingles") - F.col("pivot_size")))
        maybe = ((differ * (100 + percent) <= (F.col("n_shingles") + F.col("pivot_size")) * (100 - percent))
                 & (F.col("n_shingles") <= F.col("pivot_most")) & (F.col("pivot_size") <= F.col("most")))
        candidates = (
            members.join(pivots, "region").where((F.col("component") != F.col("pivot_component")) & near & maybe)
            .select(F.greatest("node", "pivot").alias("node"), F.least("node", "pivot").alias("pivot"),
                    F.greatest("component", "pivot_component").alias("a"),
                    F.least("component", "pivot_component").alias("b")).distinct())
        checked = reliable_checkpoint(bounded(candidates, one, percent))
        pairs = checked.where("maybe").drop("low", "maybe")
        compared = pairs.select("node").union(pairs.select("pivot")).distinct()
        sets = reliable_checkpoint(sets_of(docs, reliable_checkpoint(one.select("key", "node").join(compared, "node")), size))
        measured = reliable_checkpoint(distances(pairs, sets))
        links = measured.where(f"100 * shared >= {percent} * total").select("a", "b")
        if not links.isEmpty():
            merges.append(components(links))
            members = _renamed(members, merges[-1])
        mixed = members.join(unfinished(members, count), "region")
        if not rare:
            rare = True
            left = reliable_checkpoint(mixed.select("node", "component").distinct())
            wanted = reliable_checkpoint(one.select("key", "node").join(left.select("node"), "node"))
            found = rare_regions(reliable_checkpoint(sets_of(docs, wanted, size)), percent)
            members = reliable_checkpoint(found.join(ranked(found, one), "node").join(left, "node").withColumns(unknown))
            members = reliable_checkpoint(members.join(unfinished(members, 0), "region"))
            continue
        exact = 1 - F.col("shared") / F.col("total")
        far = measured.select(F.col("node").alias("a"), F.col("pivot").alias("b"), exact.alias("low"), exact.alias("high")).union(
            checked.where("not maybe").select("node", "pivot", "low", F.lit(1.0)))
        rest = (mixed.drop("low", "high")
                .join(pivots.select("region", F.col("pivot").alias("node")), ["region", "node"], "left_anti")
                .join(pivots.where("place = 1").select("region", "pivot"), "region"))
        members = reliable_checkpoint(
            rest.join(far, (F.greatest("node", "pivot") == F.col("a")) & (F.least("node", "pivot") == F.col("b")), "left")
            .select("region", "node", "n_shingles", "parity", "most", F.coalesce("low", F.lit(2.0)).alias("rank"), "low", "high", "component"))
        count *= MORE_PIVOTS
    named = one.select("node", "doc_id", F.col("node").alias("component"))
    for merge in merges:
        named = _renamed(named, merge)
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (all_nodes.select("doc_id", "n_shingles", "node")
            .join(named.join(least, "component").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _renamed(rows: DataFrame, merge: DataFrame) -> DataFrame:
    """``rows`` with the new names of their components."""
    new = merge.select(F.col("node").alias("component"), F.col("component").alias("name"))
    return rows.join(new, "component", "left").withColumn("component", F.coalesce("name", "component")).drop("name")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of every group the one with the smallest doc_id stays.

    All columns stay, whatever their names.  Of rows with one doc_id one stays; rows without it all stay,
    as do documents without words.
    """
    first = similar_groups(docs, size, percent).where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("key"))
    kept = rows.join(first, F.col("key") == F.col("first"), "left_semi").dropDuplicates(["key"])
    return kept.union(rows.where("key is null")).select("doc.*")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return similar_groups(read_table(spark, data_dir, "documents"), size=3, percent=90)
