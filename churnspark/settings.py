"""Defaults shared by the jobs: column roles, split, sweep and monitoring settings."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Column roles of the cleaned customer table.
KEY = "customerid"
LABEL = "churn"
JOB = "job_id"
LOAD_DATE = "date"
UPLOAD_TIME = "uploaded_at"
NOTES = "notes"
CHARGES_TEXT = "totalcharges"

# Registered model that training runs are logged for, unless named otherwise.
MODEL_NAME = "Churn_models"

# Columns that describe a load, not a customer.
METADATA = (JOB, LOAD_DATE, UPLOAD_TIME)

# Tokens read as missing by the CSV scan, besides the empty field.
NA_TOKENS = ("NA", "N/A", "NaN", "null", "None")

# Label values read as the positive / negative class (compared trimmed, lower case).
POSITIVE_LABELS = ("yes", "true", "1")
NEGATIVE_LABELS = ("no", "false", "0")

# Registry stage names as reported, and the misspelling accepted for Staging.
STAGES = ("None", "Staging", "Production", "Archived")
STAGE_ALIASES = {"stagging": "Staging"}


@dataclass(frozen=True)
class SplitSettings:
    test_share: float = 0.3
    seed: int = 11


@dataclass(frozen=True)
class SweepSettings:
    c_values: tuple = (1, 3, 5, 7, 9, 11, 13)
    threshold: float = 0.5


@dataclass(frozen=True)
class TreeSearch:
    trials: int = 50
    seed: int = 11
    depth: tuple = (1, 14)          # inclusive ranges
    min_split: tuple = (2, 14)
    min_leaf: tuple = (1, 14)
    criteria: tuple = ("gini", "entropy")


@dataclass(frozen=True)
class BoostSearch:
    trials: int = 50
    seed: int = 11
    max_rounds: int = 1000
    patience: int = 50
    depth_step: int = 3
    depth_max: int = 15
    log_lr: tuple = (-3.0, 0.0)     # learning rate e^-3 .. 1
    log_child_weight: tuple = (1.0, 3.0)


@dataclass(frozen=True)
class MonitorSettings:
    cutoff: _dt.date = _dt.date(2026, 4, 6)
    window_rows: int = 1000
    small_sample_rows: int = 1000
    drift_share: float = 0.5
    p_value: float = 0.05
    distance: float = 0.1
    default_alias: str = "Production"
    scoring_threshold: float = 0.6
    evaluation_threshold: float = 0.5
    lateness_days: int = 3


@dataclass(frozen=True)
class Settings:
    split: SplitSettings = field(default_factory=SplitSettings)
    sweep: SweepSettings = field(default_factory=SweepSettings)
    trees: TreeSearch = field(default_factory=TreeSearch)
    boost: BoostSearch = field(default_factory=BoostSearch)
    monitor: MonitorSettings = field(default_factory=MonitorSettings)
    top_n: int = 3


DEFAULTS = Settings()
