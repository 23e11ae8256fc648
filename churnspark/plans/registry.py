"""Registry jobs over the runs table and the registry event history.

The given ``model_events`` table is the recorded history; jobs that decide
something append new events to a store folder, and the registry state is
always read as the union of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark import settings
from churnspark.operators import registry as R
from churnspark.session import fresh_store_path, reliable_checkpoint
from churnspark.sources.tables import TableStore, read_table

EVENTS_TABLE = "model_events"


class Registry:
    """Runs and registry events: the recorded tables plus what jobs appended to a store."""

    def __init__(self, runs: DataFrame, events: DataFrame, store: TableStore | None = None):
        self.base_runs = runs
        self.base_events = events.select(*[F.col(f.name).cast(f.dataType) for f in R.EVENT_SCHEMA.fields])
        self.store = store

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, store: TableStore | None = None) -> "Registry":
        return cls(read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "model_events"), store)

    @property
    def events(self) -> DataFrame:
        if self.store is not None and self.store.exists(EVENTS_TABLE):
            return self.base_events.unionByName(self.store.read(EVENTS_TABLE, R.EVENT_SCHEMA))
        return self.base_events

    @property
    def runs(self) -> DataFrame:
        if self.store is not None and self.store.exists("runs"):
            return self.base_runs.unionByName(self.store.read("runs"), allowMissingColumns=True)
        return self.base_runs

    def append_events(self, new_events: DataFrame) -> None:
        self.store.append(new_events.select(*[F.col(f.name).cast(f.dataType) for f in R.EVENT_SCHEMA.fields]),
                          EVENTS_TABLE, check_schema=False)


def auto_deploy(reg: Registry, top_n: int = settings.DEFAULTS.top_n) -> DataFrame:
    """Rank runs, register the top ones, stage the best, promote it when staging changed.

    All new events -- registrations, stage and alias moves, archives and run
    tombstones -- are computed first and appended in one write, so a call
    either records all of its decisions or none.  Returns one outcome row per
    model name in ``runs``: no_models, no_change, staging or production.
    """
    events, runs = reg.events, reg.runs
    summary = R.run_summary(runs, events)
    top = reliable_checkpoint(R.top_runs(summary, top_n))
    # each step's events are materialized before the next step reads them
    new_versions = R.register_versions(top, events)
    reg_events = reliable_checkpoint(R.as_events(
        new_versions.select("model_name", "version", "run_id", "rank", F.lit("register").alias("action"),
                            F.lit("None").alias("stage")), events, order_cols=("model_name", "rank")))
    ev1 = events.unionByName(reg_events)
    staged = reliable_checkpoint(R.promote_staging(top, ev1, runs))
    st_events = reliable_checkpoint(R.as_events(staged, ev1))
    ev2 = ev1.unionByName(st_events)
    promoted = reliable_checkpoint(R.promote_production(ev2, runs, models=staged))
    pr_events = reliable_checkpoint(R.as_events(promoted, ev2))
    ev3 = ev2.unionByName(pr_events)
    expired = R.expire_runs(summary, top, ev3)
    tomb = R.as_events(expired.select("model_name", F.lit(None).cast("int").alias("version"), "run_id",
                                      F.lit(R.EXPIRE).alias("action")), ev3, order_cols=("model_name", "run_id"))
    new_events = reliable_checkpoint(
        reg_events.unionByName(st_events).unionByName(pr_events).unionByName(tomb))
    if new_events.limit(1).count():
        reg.append_events(new_events)

    staged_v = staged.where(F.col("action") == "set_stage").select("model_name", F.col("version").alias("_sv"))
    prod_v = promoted.where((F.col("action") == "set_stage") & (F.col("stage") == "Production")) \
        .select("model_name", F.col("version").alias("_pv"))
    regs = R.registrations(ev3)
    models = runs.select("model_name").distinct()
    has_runs = summary.select("model_name").distinct().withColumn("_has", F.lit(True))
    out = (models.join(has_runs, "model_name", "left").join(staged_v, "model_name", "left")
           .join(prod_v, "model_name", "left")
           .withColumn("outcome", F.when(F.col("_has").isNull(), "no_models")
                       .when(F.col("_sv").isNull(), "no_change")
                       .when(F.col("_pv").isNull(), "staging").otherwise("production"))
           .withColumn("version", F.coalesce("_pv", "_sv").cast("int")))
    metrics = runs.select("run_id", "f1_score", "accuracy_score")
    out = (out.join(regs, ["model_name", "version"], "left").join(metrics, "run_id", "left")
           .select("model_name", "outcome", "version",
                   F.when(F.col("version").isNotNull(), F.coalesce("f1_score", F.lit(0.0))).alias("f1_score"),
                   F.when(F.col("version").isNotNull(), F.coalesce("accuracy_score", F.lit(0.0)))
                   .alias("accuracy_score")))
    return out


# ---------------------------------------------------------------- (spark, data_dir) queries

def _reg(spark, data_dir):
    return Registry.from_dir(spark, data_dir)


def _store(spark: SparkSession, path: str | None, name: str) -> TableStore:
    """The registry's store; a fresh one unless a path is given."""
    return TableStore(spark, path or fresh_store_path(spark, name))


def _appended(reg: Registry, decisions: DataFrame, order: tuple[str, ...], **constant) -> DataFrame:
    """Record the decisions as events in the registry's store, and return them."""
    decisions = reliable_checkpoint(decisions)
    rows = decisions.withColumns({name: F.lit(value) for name, value in constant.items()})
    if not decisions.isEmpty():
        reg.append_events(R.as_events(rows, reg.events, order_cols=order))
    return decisions


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per finished active run with metrics, tags and duration."""
    return R.run_summary(read_table(spark, data_dir, "runs"))


def top_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best three runs per model."""
    return R.top_runs(R.run_summary(read_table(spark, data_dir, "runs")), settings.DEFAULTS.top_n)


def expire_runs(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Append tombstones for runs outside each model's top three that no staged version needs."""
    r = Registry.from_dir(spark, data_dir, _store(spark, store_path, "expire_runs"))
    summary = R.run_summary(r.runs, r.events)
    expired = R.expire_runs(summary, R.top_runs(summary, settings.DEFAULTS.top_n), r.events)
    return _appended(r, expired.withColumn("version", F.lit(None).cast("int")), ("model_name", "run_id"),
                     action=R.EXPIRE).drop("version")


def register_versions(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Register unregistered top runs under their next versions."""
    r = Registry.from_dir(spark, data_dir, _store(spark, store_path, "register_versions"))
    new = R.register_versions(R.top_runs(R.run_summary(r.runs), settings.DEFAULTS.top_n), r.events)
    return _appended(r, new, ("model_name", "version"), action="register", stage="None")


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest version per current stage per model."""
    return R.latest_versions(_reg(spark, data_dir).events)


def resolve_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version, run and stored-model location behind every alias."""
    r = _reg(spark, data_dir)
    return R.resolve_alias(r.events, r.runs)


def model_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model version, run and stored model behind every scoring request when it was submitted."""
    r = _reg(spark, data_dir)
    return R.resolve_at(read_table(spark, data_dir, "scoring_batches"), r.events, r.runs)


def is_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's best run beats its production run."""
    r = _reg(spark, data_dir)
    return R.is_better(R.top_runs(R.run_summary(r.runs), settings.DEFAULTS.top_n), r.events, r.runs)


def promote_staging(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Append stage and alias events for models whose best run beats production."""
    r = Registry.from_dir(spark, data_dir, _store(spark, store_path, "promote_staging"))
    top = R.top_runs(R.run_summary(r.runs), settings.DEFAULTS.top_n)
    return _appended(r, R.promote_staging(top, r.events, r.runs, R.register_versions(top, r.events)), ("model_name", "seq"))


def promote_production(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Append archive and promote events for models whose latest Staging version beats production."""
    r = Registry.from_dir(spark, data_dir, _store(spark, store_path, "promote_production"))
    return _appended(r, R.promote_production(r.events, r.runs).select(
        "model_name", "seq", "version", "action", "stage", "alias"), ("model_name", "seq"))


def assign_alias(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Append production alias events for models without one."""
    r = Registry.from_dir(spark, data_dir, _store(spark, store_path, "assign_alias"))
    return _appended(r, R.assign_alias(r.events), ("model_name",))


def auto_deploy_job(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The deployment job on a fresh registry store seeded by the recorded tables."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "registry"))
    return auto_deploy(Registry.from_dir(spark, data_dir, store))


def strict_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs whose F1 and accuracy both beat the previous finished run of the model."""
    from churnspark.operators.evaluation import strict_improvement as si
    return si(read_table(spark, data_dir, "runs"))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged values of each metric of each run in step order."""
    from churnspark.operators.evaluation import metric_history as mh
    return mh(read_table(spark, data_dir, "run_metrics"))



# ---------------------------------------------------------------- reference SQL (DuckDB)

# Shared CTEs: finished active runs, top three per model, registered versions, current stages, aliases.
_STATE = """
summary AS (
  SELECT run_id, model_name, coalesce(f1_score, 0.0) AS f1_score, coalesce(accuracy_score, 0.0) AS accuracy_score,
         (end_ms - start_ms) / 1000.0 AS duration_s
  FROM runs WHERE lower(trim(lifecycle_stage)) = 'active' AND end_ms IS NOT NULL),
top AS (
  SELECT * FROM (
    SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name
             ORDER BY f1_score DESC, duration_s ASC, run_id ASC) AS INTEGER) AS rank, run_id, f1_score, duration_s
    FROM summary) WHERE rank <= 3),
regs AS (
  SELECT model_name, version, run_id FROM (
    SELECT model_name, version, run_id,
           row_number() OVER (PARTITION BY model_name, version ORDER BY event_ts DESC, event_id DESC) AS k
    FROM model_events WHERE action = 'register') WHERE k = 1),
known AS (SELECT DISTINCT model_name, version FROM model_events WHERE action IN ('register', 'set_stage')),
staged AS (
  SELECT model_name, version, s FROM (
    SELECT model_name, version,
           CASE WHEN lower(trim(stage)) = 'stagging' THEN 'staging' ELSE lower(trim(stage)) END AS s,
           row_number() OVER (PARTITION BY model_name, version ORDER BY event_ts DESC, event_id DESC) AS k
    FROM model_events WHERE action = 'set_stage') WHERE k = 1),
stages AS (
  SELECT known.model_name, known.version,
         coalesce(upper(substr(s, 1, 1)) || substr(s, 2), 'None') AS stage
  FROM known LEFT JOIN staged USING (model_name, version)),
aliases AS (
  SELECT model_name, alias, version FROM (
    SELECT model_name, lower(trim(alias)) AS alias, version, action,
           row_number() OVER (PARTITION BY model_name, lower(trim(alias)) ORDER BY event_ts DESC, event_id DESC) AS k
    FROM model_events WHERE action IN ('set_alias', 'delete_alias')) WHERE k = 1 AND action = 'set_alias'),
incumbent AS (
  SELECT a.model_name, r.run_id AS inc_run_id, coalesce(x.f1_score, 0.0) AS inc_f1,
         (x.end_ms - x.start_ms) / 1000.0 AS inc_duration
  FROM aliases a LEFT JOIN regs r USING (model_name, version) LEFT JOIN runs x ON x.run_id = r.run_id
  WHERE a.alias = 'production')
"""

# Best three runs of each model by F1, shorter duration first on ties.
TOP_RUNS_SQL = f"WITH {_STATE} SELECT model_name, rank, run_id, f1_score, duration_s FROM top"

# Runs outside the top three that no Staging or Production version needs.
EXPIRE_RUNS_SQL = f"""
WITH {_STATE},
protected AS (SELECT DISTINCT r.run_id FROM stages s JOIN regs r USING (model_name, version)
              WHERE s.stage IN ('Staging', 'Production'))
SELECT run_id, model_name FROM summary
WHERE run_id NOT IN (SELECT run_id FROM top) AND run_id NOT IN (SELECT run_id FROM protected WHERE run_id IS NOT NULL)
"""

# Next version numbers for top runs without a register event, best first.
REGISTER_VERSIONS_SQL = f"""
WITH {_STATE},
m AS (SELECT model_name, max(version) AS m FROM model_events WHERE action = 'register' GROUP BY 1),
cand AS (SELECT * FROM top WHERE run_id NOT IN (
           SELECT run_id FROM model_events WHERE action = 'register' AND run_id IS NOT NULL))
SELECT c.model_name, c.run_id, c.rank,
       CAST(coalesce(m.m, 0) + row_number() OVER (PARTITION BY c.model_name ORDER BY c.rank) AS INTEGER) AS version
FROM cand c LEFT JOIN m USING (model_name)
"""

# Highest version per current stage of each model, with its registered run.
LATEST_VERSIONS_SQL = f"""
WITH {_STATE},
hi AS (SELECT model_name, stage, max(version) AS version FROM stages GROUP BY 1, 2)
SELECT hi.model_name, hi.stage, hi.version, regs.run_id FROM hi LEFT JOIN regs USING (model_name, version)
"""

# Version, registered run and stored-model location behind each alias.
RESOLVE_ALIAS_SQL = f"""
WITH {_STATE}
SELECT a.model_name, a.alias, a.version, r.run_id, x.artifact_uri
FROM aliases a LEFT JOIN regs r USING (model_name, version) LEFT JOIN runs x ON x.run_id = r.run_id
"""

# Whether each model's rank-one run beats the run behind its production alias.
IS_BETTER_SQL = f"""
WITH {_STATE}
SELECT t.model_name, t.run_id AS challenger_run_id, i.inc_run_id AS incumbent_run_id,
       coalesce(i.inc_run_id IS NULL OR t.f1_score > i.inc_f1
                OR (t.f1_score = i.inc_f1 AND coalesce(t.duration_s < i.inc_duration, false)), false) AS better
FROM top t LEFT JOIN incumbent i USING (model_name) WHERE t.rank = 1
"""

# The production alias for the highest registered version of each model lacking one.
ASSIGN_ALIAS_SQL = f"""
WITH {_STATE}
SELECT model_name, CAST(max(version) AS INTEGER) AS version, 'set_alias' AS action, 'Production' AS alias
FROM model_events WHERE action = 'register'
  AND model_name NOT IN (SELECT model_name FROM aliases WHERE alias = 'production')
GROUP BY model_name
"""

# Finished runs whose F1 and accuracy both beat the previous finished run of the model.
STRICT_IMPROVEMENT_SQL = """
WITH r AS (
  SELECT run_id, model_name, f1_score, accuracy_score,
         lag(run_id) OVER w AS previous_run_id, lag(f1_score) OVER w AS pf1, lag(accuracy_score) OVER w AS pacc
  FROM runs WHERE upper(trim(status)) = 'FINISHED' AND lower(trim(lifecycle_stage)) = 'active'
  WINDOW w AS (PARTITION BY model_name ORDER BY start_ms, run_id))
SELECT run_id, model_name, previous_run_id, coalesce(f1_score > pf1 AND accuracy_score > pacc, false) AS improved
FROM r
"""

# Logged values of each metric of each run, sorted by step, then time, then value.
METRIC_HISTORY_SQL = """
SELECT run_id, key, CAST(count(*) AS BIGINT) AS points,
       arg_max(value, (step, timestamp_ms, value)) AS last_value,
       list({'step': step, 'value': value, 'timestamp_ms': timestamp_ms} ORDER BY step, timestamp_ms, value) AS history
FROM run_metrics GROUP BY run_id, key
"""
