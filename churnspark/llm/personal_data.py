"""Personal data and credentials in text, as spans of code points.

Four kinds have fixed forms: email, ip, card and phone.  Identifiers without one are found by
bootstrapping.  Candidates are tokens of at least eight characters with a digit.  Those that look
like keys (long hex strings with a letter, access key ids) and all values of a fixed form are the seeds; the label
before a value (``password=``, ``ssn: ``) is its pattern.  A pattern's confidence is the share of known values among the
different values that follow it; patterns above the limit make their other values known, which
again raises the patterns those values have elsewhere, until no value is added.  The graph of patterns and values is scored
with joins and sums, so it may be as large as the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.expressions import let, row_key, whole_rows, with_text
from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TOKEN = r"(?<![A-Za-z0-9_/+-])[A-Za-z_/+-]*+[0-9][A-Za-z0-9_/+-]*+"
LABEL = r"([A-Za-z_]{1,40}\s{0,3}[=:#\"'][^A-Za-z0-9]{0,8})$"
SEED = r"^(?:(?=[0-9]*[a-f])[0-9a-f]{16,}|AKIA[0-9A-Z]{16})$"
CONFIDENCE = 0.6
SUPPORT = 2  # known values that a pattern needs

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def occurrences(text: Column, pattern: str) -> Column:
    """All matches from left to right: start, end (exclusive), value, and the text before it."""
    def placed(values: Column, gaps: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            gap, value = F.get(gaps, i), F.get(values, i)
            start = state["at"] + F.length(gap)
            end = start + F.length(value)
            span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"),
                            F.right(gap, F.lit(64)).alias("before"))
            return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), none, add)["spans"]

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(values, gaps))
    ).otherwise(F.array().cast(_SPANS)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts twice, less 9 above 9."""
    back = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0))
    worth = F.transform(back, lambda x, i: F.when(i % 2 == 1, F.translate(x, "0123456789", "0246813579"))
                        .otherwise(x).cast("int"))
    return F.aggregate(worth, F.lit(0), lambda n, x: n + x) % 10 == 0


def fixed_forms(text: Column) -> Column:
    """Spans of the kinds with a fixed form: start, kind's place in KINDS, end; by start, then kind."""
    some = text.rlike("[0-9]")
    forms = [
        (text.contains("@"), EMAIL, lambda v: F.lit(True)),
        (some, IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        (some, CARD, lambda v: F.when(F.length(_digits(v)).between(12, 19), luhn(_digits(v))).otherwise(False)),
        (text.contains("+"), PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
    ]
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def spans(kind: int, worth: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
        found = F.filter(occurrences(text, pattern), lambda x: valid(x["value"]))
        return F.when(worth, F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))).otherwise(empty)

    return F.sort_array(F.concat(*(spans(kind, *form) for kind, form in enumerate(forms))))


def candidates(text: Column) -> Column:
    """Tokens that may be identifiers: start, end, value, before."""
    return F.when(text.rlike("[0-9]"), F.filter(occurrences(text, TOKEN), lambda x: F.length(x["value"]) >= 8)
                  ).otherwise(F.array().cast(_SPANS))


def labelled(text: Column, spans: Column) -> Column:
    """The value of every span and the text before it."""
    return F.transform(spans, lambda x: F.struct(
        F.substring(text, x["start"] + 1, x["end"] - x["start"]).alias("value"),
        F.substring(text, F.greatest(x["start"] - 63, F.lit(1)), F.least(x["start"], F.lit(64))).alias("before")))


def label_of(before: Column) -> Column:
    return F.lower(F.regexp_extract(before, LABEL, 1))


def known_values(tokens: DataFrame, confidence: float = CONFIDENCE, support: int = SUPPORT) -> DataFrame:
    """The values (column ``known``) that seeds and confident patterns mark, from (value, label, seed) rows."""
    edges = reliable_checkpoint(tokens.groupBy("value", "label").agg(F.max("seed").alias("seed")))
    known = edges.where("seed").select(F.col("value").alias("known")).distinct()
    before, size = -1, known.count()
    while size > before:
        scored = edges.where("label <> ''").join(known, F.col("value") == F.col("known"), "left")
        patterns = (scored.groupBy(F.col("label").alias("pattern"))
                    .agg(F.count("known").alias("hits"), F.count("*").alias("all"))
                    .where((F.col("hits") >= support) & (F.col("hits") >= confidence * F.col("all"))))
        more = edges.join(patterns, F.col("label") == F.col("pattern"), "left_semi").select(F.col("value").alias("known"))
        known = reliable_checkpoint(known.union(more).distinct())
        before, size = size, known.count()
    return known


def find_spans(docs: DataFrame) -> DataFrame:
    """For every document: doc_id, row (hash of key and text), base and spans (start, kind, end).

    Null texts are empty.  ``base`` has the fixed forms; ``spans`` also the identifiers found by
    their patterns, where they don't overlap a fixed form.
    """
    text = F.coalesce("text", F.lit(""))
    read = reliable_checkpoint(docs.select(
        "doc_id", row_key("doc_id", "text").alias("row"), candidates(text).alias("tokens"),
        let(fixed_forms(text), lambda x: F.struct(x.alias("base"), labelled(text, x).alias("fixed"))).alias("forms")
    ).select("doc_id", "row", "tokens", "forms.*"))
    tokens = read.select("row", "base", F.explode("tokens").alias("token")).where(
        ~F.exists("base", lambda x: (x["start"] < F.col("token.end")) & (x["end"] > F.col("token.start")))
    ).select("row", "token.start", "token.end", "token.value",
             label_of(F.col("token.before")).alias("label"))
    seeds = read.select(F.explode("fixed").alias("form")).select(
        "form.value", label_of(F.col("form.before")).alias("label"), F.lit(True).alias("seed"))
    values = tokens.select("value", "label", F.col("value").rlike(SEED).alias("seed")).union(seeds)
    span = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    more = (tokens.join(known_values(values), F.col("value") == F.col("known"))
            .groupBy(F.col("row").alias("of_row")).agg(F.collect_set(span).alias("more")))
    return read.join(more, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "row", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
            F.sort_array(F.concat("base", "more"))).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; n_chars is that of the new text.

    All rows and columns stay, whatever their names; null texts stay null.
    """
    found = find_spans(docs).where(F.size("spans") > 0).groupBy(F.col("row").alias("of_row")).agg(
        F.first("spans").alias("spans"))
    names, old = F.array(*(F.lit(f"[{x.upper()}]") for x in KINDS)), F.col("doc.text")

    def cover(state: Column, span: Column) -> Column:
        gap = F.substring(old, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.when(span["start"] >= state["at"], F.get(names, span["kind"])).otherwise("")
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"),
                        F.array_append(state["parts"], F.concat(gap, name)).alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    covered = F.aggregate("spans", begin, cover, lambda x: F.concat(
        F.array_join(x["parts"], ""), F.substring(old, x["at"] + 1, F.length(old))))
    rows = whole_rows(docs).join(found, F.col("row") == F.col("of_row"), "left")
    return with_text(rows, F.when(F.col("spans").isNull(), old).otherwise(covered), docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return find_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:4])),
        F.sha2(described(F.col("base")), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"))
