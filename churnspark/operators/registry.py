"""Run ranking and the model registry as set operations on two tables.

``runs`` holds one row per training run (metrics, params, tags, times);
``events`` is the append-only registry history (register, set_stage,
set_alias, delete_alias, expire_run).  The current state -- each version's
stage, where each alias points -- is derived on read by taking the latest
event per version or alias, ordered by event time then event id.  Every
decision is a join or a small window over these derived tables, so any
number of registered models is handled in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)
from pyspark.sql.window import Window

from churnspark.functions.text import alias_name, strip_space
from churnspark.operators.ranks import broadcast_if_small

EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("event_ts", TimestampType()),
    StructField("recorded_at", TimestampType()),
    StructField("model_name", StringType()),
    StructField("version", IntegerType()),
    StructField("run_id", StringType()),
    StructField("action", StringType()),
    StructField("stage", StringType()),
    StructField("alias", StringType()),
])

EXPIRE = "expire_run"


def run_summary(runs: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Finished active runs: metrics with absent as 0, tags with absent as 'unknown', duration in s.

    Runs with an ``expire_run`` tombstone in ``events`` are left out.
    """
    active = runs.where((F.lower(strip_space("lifecycle_stage")) == "active") & F.col("end_ms").isNotNull())
    if events is not None:
        dead = events.where(F.col("action") == EXPIRE).select("run_id").distinct()
        active = active.join(dead, "run_id", "left_anti")
    metric = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    return active.select(
        "run_id", "experiment_id", "model_name", "status",
        metric("f1_score"), metric("accuracy_score"), metric("precision_score"), metric("recall_score"),
        ((F.col("end_ms") - F.col("start_ms")) / 1000.0).alias("duration_s"),
        F.coalesce(F.col("tags")["developer"], F.lit("unknown")).alias("developer"),
        F.coalesce(F.col("tags")["model"], F.lit("unknown")).alias("model_tag"),
        "params", "artifact_uri")


def top_runs(summary: DataFrame, n: int = 3) -> DataFrame:
    """Best ``n`` runs per model: F1 descending, shorter duration, then run id."""
    w = Window.partitionBy("model_name").orderBy(F.desc("f1_score"), F.asc("duration_s"), F.asc("run_id"))
    return (summary.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("model_name", "rank", "run_id", "f1_score", "duration_s"))


def _latest(df: DataFrame, keys, value_cols) -> DataFrame:
    """Per key, the values of the latest event (event_ts, then event_id)."""
    order = F.struct(F.col("event_ts"), F.col("event_id"))
    return df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), order).alias("_last")) \
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def registrations(events: DataFrame) -> DataFrame:
    """(model_name, version, run_id) of each register event."""
    reg = events.where(F.col("action") == "register")
    return _latest(reg, ["model_name", "version"], ["run_id"])


def version_stages(events: DataFrame) -> DataFrame:
    """Current stage of every known version: latest set_stage, else 'None' once registered."""
    known = events.where(F.col("action").isin("register", "set_stage")).select("model_name", "version").distinct()
    staged = _latest(events.where(F.col("action") == "set_stage"), ["model_name", "version"], ["stage"])
    return (known.join(staged, ["model_name", "version"], "left")
            .select("model_name", "version",
                    F.coalesce(alias_name(F.col("stage")), F.lit("None")).alias("stage")))


def latest_versions(events: DataFrame) -> DataFrame:
    """Highest version in each current stage of each model, with its registered run."""
    top = version_stages(events).groupBy("model_name", "stage").agg(F.max("version").alias("version"))
    return top.join(registrations(events), ["model_name", "version"], "left") \
        .select("model_name", "stage", "version", "run_id")


def alias_targets(events: DataFrame) -> DataFrame:
    """Where each (model, alias) points: latest set_alias unless a later delete_alias."""
    alias_ev = (events.where(F.col("action").isin("set_alias", "delete_alias"))
                .withColumn("alias", F.lower(strip_space("alias"))))
    last = _latest(alias_ev, ["model_name", "alias"], ["action", "version"])
    return last.where(F.col("action") == "set_alias").select("model_name", "alias", "version")


def resolve_alias(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Version, registered run and stored-model location behind each alias."""
    return (alias_targets(events)
            .join(registrations(events), ["model_name", "version"], "left")
            .join(runs.select("run_id", "artifact_uri"), "run_id", "left")
            .select("model_name", "alias", "version", "run_id", "artifact_uri"))


def resolve_at(requests: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per request the version, run and stored model that its alias stood for when it was submitted.

    ``requests`` has batch_id, file_name, submitted_at, model_name and alias (trimmed, any case; null
    means production).  Only events up to that time count, in order of event time and id.  ``status`` is
    bad_file for names that don't end in ``.csv``, no_model where the alias points nowhere, else ok.  An
    alias has few events, so its history is one value, and requests of a busy model stay where they are.
    """
    def history(kept: DataFrame, keys: list[str], *values: str) -> DataFrame:
        return broadcast_if_small(kept.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct("event_ts", "event_id", *values))).alias("_" + values[0])))

    def latest(name: str) -> Column:
        return F.try_element_at(F.filter(name, lambda x: x["event_ts"] <= F.col("submitted_at")), F.lit(-1))

    moves = events.where(F.col("action").isin("set_alias", "delete_alias")).withColumn("alias", F.lower(strip_space("alias")))
    made = events.where(F.col("action") == "register")
    asked = requests.select("batch_id", "file_name", "submitted_at", "model_name",
                            F.coalesce(F.lower(strip_space("alias")), F.lit("production")).alias("alias"))
    last = F.col("_last")
    found = (asked.join(history(moves, ["model_name", "alias"], "action", "version"), ["model_name", "alias"], "left")
             .withColumn("_last", latest("_action"))
             .withColumn("status", F.when(~F.lower("file_name").endswith(".csv"), "bad_file")
                         .when(F.coalesce(last["action"] == "set_alias", F.lit(False)), "ok").otherwise("no_model"))
             .withColumn("version", F.when(F.col("status") == "ok", last["version"])))
    return (found.join(history(made, ["model_name", "version"], "run_id"), ["model_name", "version"], "left")
            .withColumn("run_id", latest("_run_id")["run_id"])
            .join(runs.select("run_id", "artifact_uri"), "run_id", "left")
            .select("batch_id", "model_name", "alias", "status", "version", "run_id", "artifact_uri"))


def _run_metrics(runs: DataFrame, prefix: str) -> DataFrame:
    return runs.select(
        F.col("run_id").alias(f"{prefix}_run_id"),
        F.coalesce(F.col("f1_score"), F.lit(0.0)).alias(f"{prefix}_f1"),
        ((F.col("end_ms") - F.col("start_ms")) / 1000.0).alias(f"{prefix}_duration"))


def better(ch_f1, ch_dur, inc_run, inc_f1, inc_dur):
    """No incumbent, higher F1, or equal F1 and strictly shorter duration."""
    return (inc_run.isNull() | (ch_f1 > inc_f1) | ((ch_f1 == inc_f1) & F.coalesce(ch_dur < inc_dur, F.lit(False))))


def incumbents(events: DataFrame, runs: DataFrame) -> DataFrame:
    """(model_name, incumbent run and metrics) of the version the production alias points to."""
    prod = alias_targets(events).where(F.col("alias") == "production")
    with_run = prod.join(registrations(events), ["model_name", "version"], "left")
    return with_run.select("model_name", F.col("run_id").alias("inc_run_id")).join(
        _run_metrics(runs, "inc"), "inc_run_id", "left")


def is_better(top: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether each model's rank-1 run beats the run behind its production version."""
    ch = top.where(F.col("rank") == 1).select("model_name", F.col("run_id").alias("challenger_run_id"),
                                              F.col("f1_score").alias("ch_f1"), F.col("duration_s").alias("ch_dur"))
    joined = ch.join(incumbents(events, runs), "model_name", "left")
    flag = better(F.col("ch_f1"), F.col("ch_dur"), F.col("inc_run_id"), F.col("inc_f1"), F.col("inc_duration"))
    return joined.select("model_name", "challenger_run_id", F.col("inc_run_id").alias("incumbent_run_id"),
                         F.coalesce(flag, F.lit(False)).alias("better"))


def register_versions(top: DataFrame, events: DataFrame) -> DataFrame:
    """Next version numbers for top runs not yet registered, best run first."""
    registered = events.where(F.col("action") == "register")
    known = registered.select("run_id").distinct()
    m = events.where(F.col("action") == "register").groupBy("model_name").agg(F.max("version").alias("_m"))
    cand = top.join(known, "run_id", "left_anti").join(m, "model_name", "left")
    w = Window.partitionBy("model_name").orderBy("rank")
    return cand.select("model_name", "run_id", "rank",
                       (F.coalesce("_m", F.lit(0)) + F.row_number().over(w)).cast("int").alias("version"))


def expire_runs(summary: DataFrame, top: DataFrame, events: DataFrame) -> DataFrame:
    """Runs outside the top ranks that no Staging or Production version needs."""
    protected = (version_stages(events).where(F.col("stage").isin("Staging", "Production"))
                 .join(registrations(events), ["model_name", "version"]).select("run_id").distinct())
    return (summary.select("run_id", "model_name")
            .join(top.select("run_id"), "run_id", "left_anti")
            .join(protected, "run_id", "left_anti"))


def promote_staging(top: DataFrame, events: DataFrame, runs: DataFrame,
                    new_versions: DataFrame | None = None) -> DataFrame:
    """Stage and alias each model's rank-1 run when it beats production.

    The run's version is its registered one, else the one ``new_versions``
    assigns.  Nothing is emitted when that version is already in Staging with
    the staging alias on it, so the step is idempotent.
    """
    dec = is_better(top, events, runs).where("better")
    reg = registrations(events).select("model_name", "version", F.col("run_id").alias("challenger_run_id"))
    if new_versions is not None:
        reg = reg.unionByName(new_versions.select("model_name", "version",
                                                  F.col("run_id").alias("challenger_run_id")))
    target = dec.join(reg, ["model_name", "challenger_run_id"])
    target = target.groupBy("model_name").agg(F.max("version").alias("version"))
    stages = version_stages(events)
    staging_alias = alias_targets(events).where(F.col("alias") == "staging") \
        .select("model_name", F.col("version").alias("_alias_v"))
    done = (target.join(stages, ["model_name", "version"], "left").join(staging_alias, "model_name", "left")
            .where(~F.coalesce((F.col("stage") == "Staging") & (F.col("_alias_v") == F.col("version")), F.lit(False))))
    stage = done.select("model_name", "version", F.lit(1).alias("seq"), F.lit("set_stage").alias("action"),
                        F.lit("Staging").alias("stage"), F.lit(None).cast("string").alias("alias"))
    alias = done.select("model_name", "version", F.lit(2).alias("seq"), F.lit("set_alias").alias("action"),
                        F.lit(None).cast("string").alias("stage"), F.lit("staging").alias("alias"))
    return stage.unionByName(alias)


def promote_production(events: DataFrame, runs: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Promote each model's highest Staging version when it beats the incumbent; archive other Production versions."""
    stages = version_stages(events)
    cand = (stages.where(F.col("stage") == "Staging").groupBy("model_name").agg(F.max("version").alias("version")))
    if models is not None:
        cand = cand.join(models.select("model_name").distinct(), "model_name", "left_semi")
    cand = cand.join(registrations(events), ["model_name", "version"], "left")
    prod_alias = alias_targets(events).where(F.col("alias") == "production") \
        .select("model_name", F.col("version").alias("_prod_v"))
    cm = _run_metrics(runs, "ch").withColumnRenamed("ch_run_id", "run_id")
    joined = (cand.join(cm, "run_id", "left").join(incumbents(events, runs), "model_name", "left")
              .join(prod_alias, "model_name", "left"))
    ok = better(F.coalesce(F.col("ch_f1"), F.lit(0.0)), F.col("ch_duration"), F.col("inc_run_id"),
                F.col("inc_f1"), F.col("inc_duration"))
    winners = joined.where(F.coalesce(ok, F.lit(False)) &
                           ~F.coalesce(F.col("_prod_v") == F.col("version"), F.lit(False))) \
        .select("model_name", "version")
    in_prod = stages.where(F.col("stage") == "Production").select("model_name", F.col("version").alias("old"))
    archive = winners.join(in_prod, "model_name").where(F.col("old") != F.col("version"))
    w = Window.partitionBy("model_name").orderBy("old")
    archive = archive.select("model_name", F.col("old").alias("version"),
                             F.row_number().over(w).alias("seq"),
                             F.lit("set_stage").alias("action"), F.lit("Archived").alias("stage"),
                             F.lit(None).cast("string").alias("alias"))
    n_arch = archive.groupBy("model_name").agg(F.count(F.lit(1)).alias("_k"))
    base = winners.join(n_arch, "model_name", "left").withColumn("_k", F.coalesce("_k", F.lit(0)))
    promote = base.select("model_name", "version", (F.col("_k") + 1).alias("seq"), F.lit("set_stage").alias("action"),
                          F.lit("Production").alias("stage"), F.lit(None).cast("string").alias("alias"))
    alias = base.select("model_name", "version", (F.col("_k") + 2).alias("seq"), F.lit("set_alias").alias("action"),
                        F.lit(None).cast("string").alias("stage"), F.lit("Production").alias("alias"))
    return archive.unionByName(promote).unionByName(alias).withColumn("seq", F.col("seq").cast("int"))


def assign_alias(events: DataFrame) -> DataFrame:
    """Give alias 'Production' to the highest registered version of each model lacking it."""
    has = alias_targets(events).where(F.col("alias") == "production").select("model_name")
    top = events.where(F.col("action") == "register").groupBy("model_name").agg(F.max("version").alias("version"))
    return top.join(has, "model_name", "left_anti").select(
        "model_name", F.col("version").cast("int").alias("version"), F.lit("set_alias").alias("action"),
        F.lit("Production").alias("alias"))


def as_events(decisions: DataFrame, events: DataFrame, now_col=None, order_cols=("model_name", "seq")) -> DataFrame:
    """Turn decision rows (model_name, version, action, stage, alias, run_id?) into new event rows.

    New events are stamped with the job time and numbered after the highest
    existing event id, in ``order_cols`` order, so they sort after every
    recorded event.  The number of new events is bounded by the number of
    models times a few actions, so the numbering window is small.
    """
    now = now_col if now_col is not None else F.current_timestamp()
    base = events.agg(F.max("event_id")).first()[0] or 0
    cols = decisions.columns
    run = F.col("run_id") if "run_id" in cols else F.lit(None).cast("string")
    stage = F.col("stage") if "stage" in cols else F.lit(None).cast("string")
    alias = F.col("alias") if "alias" in cols else F.lit(None).cast("string")
    w = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
    return decisions.select(
        (F.lit(base) + F.row_number().over(w)).cast("long").alias("event_id"),
        now.cast("timestamp").alias("event_ts"), now.cast("timestamp").alias("recorded_at"),
        "model_name", F.col("version").cast("int").alias("version"), run.alias("run_id"),
        "action", stage.alias("stage"), alias.alias("alias"))
