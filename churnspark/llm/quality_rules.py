"""Quality rules for documents: shape of the text, and lines that many documents of a host share.

The rules on shape look at one document.  The line rule counts, for every host, how many documents
hold a line (compared in lower case with single spaces).  Copies of one document hold the same
lines without those being boilerplate, so documents with all lines equal count once.  Lines that
enough different documents hold are removed, and a document of which too little is left is rejected.
What such documents share must not vanish altogether, as near copies of one article share most of it:
of all that are depleted by the same lines the first one stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.expressions import let, row_key, whole_rows, with_text, words
from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LINE_CONTENTS = 20  # different documents of a host that hold a common line, at least
MIN_LEFT = 0.2  # share of words outside common lines that a document needs


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def _windows(w: Column) -> Column:
    """A hash of every three consecutive words."""
    hashes = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(0)))


def _repeated(windows: Column) -> Column:
    """Number of words in windows that occur twice or more."""
    def covered(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, i: F.coalesce(p["h"] == F.get(pairs, i - 1)["h"], F.lit(False))
                         | F.coalesce(p["h"] == F.get(pairs, i + 1)["h"], F.lit(False)))
        return let(twice["i"], lambda at: F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda x: x + 1), F.transform(at, lambda x: x + 2)))))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(pairs, covered))


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row a document with its counts, and the hash and words of its lines."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(text), lambda w: let(_windows(w), lambda h: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        _repeated(h).cast("long").alias("n_repeat_words"))))
    parts = let(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform(x, lambda y: F.struct(line_hash(y).alias("line"), F.size(words(y)).alias("words"))).alias("lines")))
    return docs.select(
        F.col("doc_id"), F.col(host).alias("host"), row_key("doc_id", "text").alias("row"),
        F.size(F.regexp_extract_all(text, F.lit(r"[#*$%&|<>]"), F.lit(0))).cast("long").alias("n_symbols"),
        counts.alias("counts"), parts.alias("parts")
    ).select("doc_id", "host", "row", "counts.*", "n_symbols", "parts.*")


def common_lines(measured: DataFrame, contents: int = LINE_CONTENTS) -> DataFrame:
    """(host, line) of the lines that at least so many different documents hold."""
    held = measured.select("host", F.xxhash64("lines.line").alias("content"),
                           F.explode(F.array_distinct("lines.line")).alias("line"))
    return (held.distinct().groupBy("host", "line").agg(F.count("*").alias("contents"))
            .where(F.col("contents") >= contents)
            .select(F.col("host").alias("common_host"), F.col("line").alias("common_line")))


def judge(docs: DataFrame, host: str = "source", contents: int = LINE_CONTENTS,
          min_left: float = MIN_LEFT) -> DataFrame:
    """The verdict on every document: its measures, row (hash of key and text), base_failed, common, kept.

    ``common`` has the hashes of the lines to remove.  Null texts count as empty and fail the base rules.
    Null hosts are one host.  A repeated row gets the same verdict each time.
    """
    measured = reliable_checkpoint(measures(docs, host))
    lines = measured.select("host", "row", F.explode(F.array_distinct("lines.line")).alias("line"))
    found = common_lines(measured, contents)
    removed = (lines.join(found, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line") == F.col("common_line")))
               .groupBy(F.col("row").alias("of_row")).agg(F.collect_set("line").alias("common")))
    left = F.aggregate("lines", F.lit(0).cast("long"),
                       lambda n, x: n + F.when(F.array_contains("common", x["line"]), 0).otherwise(x["words"]))
    judged = reliable_checkpoint(
        measured.join(removed, F.col("row") == F.col("of_row"), "left")
        .withColumn("words_left", F.when(F.col("common").isNull(), F.col("n_words")).otherwise(left)).drop("of_row", "lines")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("depleted", ~F.col("base_failed") & (F.col("words_left") < min_left * F.col("n_words"))))
    first = (judged.where("depleted").groupBy("host", F.sort_array("common").alias("common"))
             .agg(F.min(F.struct("doc_id", "row"))["row"].alias("of_row")).select("of_row").distinct())
    whole = F.col("of_row").isNotNull()
    return (judged.join(first, F.col("row") == F.col("of_row"), "left")
            .withColumn("words_left", F.when(whole, F.col("n_words")).otherwise(F.col("words_left")))
            .withColumn("common", F.when(~whole, F.col("common")))
            .withColumn("kept", ~F.col("base_failed") & (whole | ~F.col("depleted"))).drop("of_row", "depleted"))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their common lines; n_chars is that of the new text.

    All columns stay, whatever their names.  Null and empty texts go; repeated rows stay or go together.
    """
    verdict = judge(docs, host).where("kept").groupBy(F.col("row").alias("of_row")).agg(
        F.first("common").alias("common"))
    old = F.col("doc.text")
    rest = F.array_join(F.filter(F.split(old, "\n"), lambda x: ~F.array_contains("common", line_hash(x))), "\n")
    kept = whole_rows(docs).join(verdict, F.col("row") == F.col("of_row"))
    return with_text(kept, F.when(F.col("common").isNull(), old).otherwise(rest), docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "words_left", F.coalesce(F.size("common"), F.lit(0)).alias("n_common_lines"))
