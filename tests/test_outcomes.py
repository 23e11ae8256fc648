"""Training rows, weak groups, thresholds and customers at risk against plain versions; all rows are made up."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from churnspark.operators import outcomes as O
from churnspark.plans.outcomes import TRAINING_TABLE
from churnspark.session import fresh_store_path

UPLOADS = ("customerID string, SeniorCitizen long, Partner string, Dependents string, tenure long, PhoneService string, "
           "InternetService string, Contract string, PaperlessBilling string, PaymentMethod string, MonthlyCharges double, "
           "TotalCharges string, SupportCalls long, Notes string, Churn string, job_id string, uploaded_at timestamp, date date")
LOGS = ("log_id long, scored_at timestamp, customerid string, model_name string, registered_model string, model_version int, "
        "probability double, predicted int, actual int")
NAMES = ["C1", " c1", "c 2", "C 2 ", "c3", "c_2"]


def day(k):
    return dt.datetime(2026, 2, 1) + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def made():
    dice = random.Random(4)
    yes = lambda: dice.choice(["Yes", "no", " yes", None])
    uploads = []
    for k in range(60):
        when = day(dice.randrange(0, 40, 4))
        uploads.append((dice.choice([*NAMES, None]), dice.choice([0, 1]), yes(), yes(), dice.choice([None, 3, 9]), yes(), dice.choice(["DSL", "Fiber optic"]),
                        dice.choice(["One year", "month"]), yes(), "card", dice.choice([None, float("nan"), 20.5, 70.0]),
                        dice.choice(["10.5", " 7 ", " ", None, "junk"]), 1, None, "yes", "j", when, when.date()))
    logs = []
    for k in range(300):
        p = dice.choice([None, float("nan"), *(x / 10 for x in range(10))])
        logs.append((k, day(dice.randrange(45)), dice.choice([*NAMES, "unknown"]), dice.choice(["Production", "production ", "Staging", None]),
                     dice.choice("ab"), dice.choice([1, 2, None]), p, None if p is None else dice.choice([0, 1]), dice.choice([0, 1, None])))
    return uploads + uploads[:9], logs + logs[:30]


@pytest.fixture(scope="module")
def frames(spark, made):
    return spark.createDataFrame(made[0], UPLOADS), spark.createDataFrame(made[1], LOGS)


def known_features(made):
    """{log_id: (customer, upload time, features, log row)}, row by row."""
    text = lambda x: None if x is None else x.replace(" ", "_").lower()
    number = lambda x: None if x is None or x != x else x
    order = lambda f: [(x is not None, 0 if x is None else x) for x in f]
    found = {}
    for log in made[1]:
        if log[8] is None:
            continue
        own = [(u[16], (u[1], text(u[2]), text(u[3]), u[4], *(text(x) for x in u[5:10]), number(u[10]), u[11] and float(u[11]), u[12]))
               for u in made[0] if u[0] is not None and u[0].strip().lower() == log[2].strip().lower() and u[16] <= log[1] and u[11] not in (" ", "junk")]
        if own:
            last = max(u[0] for u in own)
            found[log[0]] = (log[2].strip().lower(), last, min((f for t, f in own if t == last), key=order), log)
    return found


def test_a_customer_with_very_many_uploads_and_predictions(spark):
    """Ten uploads a day and a hundred predictions a day: each has the upload just before it, also of an earlier day."""
    uploads = spark.range(3000).selectExpr(
        "'c1' customerID", "0L SeniorCitizen", *[f"'yes' {c}" for c in ("Partner", "Dependents")], "id tenure",
        *[f"'yes' {c}" for c in ("PhoneService", "InternetService", "Contract", "PaperlessBilling", "PaymentMethod")], "1D MonthlyCharges",
        "'1' TotalCharges", "1L SupportCalls", "'' Notes", "'yes' Churn", "'j' job_id", "timestamp_seconds(id * 8640 + 5000) uploaded_at",
        "date'2026-02-01' date")
    logs = spark.range(30000).selectExpr("id log_id", "timestamp_seconds(id * 864 + 5000) scored_at", "'C1 ' customerid", "'a' model_name",
                                         "1 predicted", "1 actual")
    found = O.with_known_features(logs, uploads)
    assert found.count() == 30000 and found.where("tenure <> floor(log_id / 10)").isEmpty()


def test_features_are_those_known_at_scoring(made, frames):
    want = known_features(made)
    got = O.with_known_features(frames[1], frames[0]).collect()
    assert len(got) == len(want) > 50
    for r in got:
        customer, uploaded, features, log = want[r.log_id]
        assert (r.customerid, r.uploaded_at, r.scored_at, r.churn) == (customer, uploaded, log[1], log[8])
        assert tuple(r[c] for c in O.FEATURES) == features


def test_segments_count_rows_and_errors(made, frames):
    want, whole = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for _, _, features, log in known_features(made).values():
        if log[3] is None or log[7] is None:
            continue
        alias, held = log[3].strip().capitalize(), dict(zip(O.FEATURES, features))
        values = [(c, held[c]) for c in O.SEGMENTS if held[c] is not None]
        for key in [None, *((*v, "", "") for v in values), *((*a, *b) for a, b in combinations(values, 2))]:
            cell = whole[alias] if key is None else want[(alias, *key)]
            cell[0] += 1
            cell[1] += log[7] != log[8]
    got = {tuple(r)[:5]: r for r in O.weak_segments(O.with_known_features(frames[1], frames[0])).collect()}
    assert {k: [r.n, r.errors] for k, r in got.items()} == dict(want)
    for key, r in got.items():
        assert r.expected_errors == pytest.approx(r.n * whole[key[0]][1] / whole[key[0]][0])


def test_best_threshold_of_all_tried(spark, made):
    four = [(900 + k, day(1), "c", "Production", "four", 1, p, 1, y) for k, (p, y) in enumerate([(0.9, 1), (0.7, 0), (0.4, 1), (0.1, 0)])]
    never = [(950, day(1), "c", "Production", "never", 1, 0.2, 0, 0), (951, day(1), "c", "Production", "never", 1, 0.3, 0, 0)]
    rows = {r[0]: r for r in made[1] + four + never}
    groups = defaultdict(list)
    for r in rows.values():
        if r[5] is not None and r[8] is not None and r[6] is not None and r[6] == r[6]:
            groups[r[4], r[5]].append((r[6], r[8]))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in O.best_thresholds(spark.createDataFrame(made[1] + four + never, LOGS)).collect()}
    assert got["four", 1] == pytest.approx((4, 0.4, 0.8, 2 / 3, 1.0, 0.5)) and got["never", 1] == (2, 0.3, 0, 0, 0, 0)
    assert set(got) == set(groups)

    def scores(own, t):
        tp, said, ones = sum(p >= t and y for p, y in own), sum(p >= t for p, _ in own), sum(y for _, y in own)
        return 2 * tp / (said + ones) if said + ones else 0.0, tp / said if said else 0.0, tp / ones if ones else 0.0

    for key, own in groups.items():
        _, t = max((scores(own, p)[0], p) for p, _ in own)
        assert got[key] == pytest.approx((len(own), t, *scores(own, t), scores(own, 0.6)[0]))


def test_customers_at_risk_by_revenue(made, frames):
    last, charges = {}, {}
    for r in made[1]:
        if r[3] and r[3].strip().lower() == "production" and r[6] is not None and r[6] == r[6]:
            who = r[2].strip().lower()
            last[who] = max(last.get(who, (day(-1),)), (r[1], r[0], r[6], r[8] or 0))
    for who in last:
        own = [(u[16], u[10]) for u in made[0] if u[0] and u[0].strip().lower() == who]
        charges[who] = max((c for t, c in own if t == max(x[0] for x in own) and c is not None and c == c), default=None)
    listed = [(who, p[2], charges[who]) for who, p in last.items() if p[2] >= 0.6 and p[3] != 1]
    listed.sort(key=lambda x: (x[2] is None, -(x[1] * x[2]) if x[2] else 0, x[0]))
    got = O.customers_at_risk(frames[1], frames[0]).orderBy("rank").collect()
    assert [(r.rank, r.customerid, r.probability, r.monthlycharges) for r in got] == [(k, *x) for k, x in enumerate(listed, 1)]
    everyone = O.customers_at_risk(frames[1], frames[0], threshold=0.0).collect()
    assert {r.customerid for r in everyone} == {who for who, p in last.items() if p[3] != 1} and len(everyone) > 1


def test_training_set_is_stored_once(spark, sf0001):
    from churnspark.plans.outcomes import outcome_training_set
    path = fresh_store_path(spark, "outcome")
    first = outcome_training_set(spark, sf0001, path).count()
    again = outcome_training_set(spark, sf0001, path)
    assert again.count() == first == again.select("log_id").distinct().count() > 0
    assert spark.read.parquet(f"{path}/{TRAINING_TABLE}").count() == first
