"""The fitted model against the conditions that its definition sets, computed plainly on all trips."""

import math

import numpy as np
import pytest

from diaryfuse import jobs
from diaryfuse.plans.cycling_choice import fit_cycling_choice


def rows_of(baseline, terms):
    rows, cycled = [], []
    for r in baseline.collect():
        values = (r.TripDisIncSW, r.Sex, r.TripPurpose_B04ID, r.CarAccess_B01ID)
        if None in values or not math.isfinite(r.TripDisIncSW):
            continue
        known = {"intercept": 1, "distance": r.TripDisIncSW, "female": r.Sex == "Female", "60plus": r.Age == "60plus",
                 f"purpose_{r.TripPurpose_B04ID}": 1, f"car_{r.CarAccess_B01ID}": 1}
        rows.append([float(known.get(t, 0)) for t in terms])
        cycled.append(r.Cycled)
    return np.array(rows), np.array(cycled)


def test_coefficients_are_the_maximum(spark, data_root, scratch):
    table = f"{data_root}/sf0.01"
    found = jobs.cycling_choice_model(spark, table, out=scratch).collect()
    terms = [r.term for r in found]
    x, cycled = rows_of(spark.read.parquet(f"{scratch}/trip_baseline"), terms)
    weights, ridge = np.array([r.coefficient for r in found]), np.array([t != "intercept" for t in terms], float)
    assert all(r.trips == len(x) for r in found) and len(set(terms)) == len(terms)
    purposes = {int(c) for c in {r.TripPurpose_B04ID for r in spark.read.parquet(f"{scratch}/trip_baseline").collect()} if c is not None}
    assert {t for t in terms if t.startswith("purpose")} == {f"purpose_{c}" for c in purposes - {min(purposes)}}
    chance = 1 / (1 + np.exp(-x @ weights))
    assert np.abs((cycled - chance) @ x - ridge * weights).max() < 1e-4 * len(x) ** 0.5
    curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
    assert [r.std_error for r in found] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(curve))), rel=1e-5)
    written = spark.read.parquet(f"{scratch}/chances").collect()
    assert sorted(r.chance for r in written) == pytest.approx(sorted(chance), rel=1e-9)
    assert spark.read.parquet(f"{scratch}/fit").first().converged


def test_nothing_to_learn(spark):
    trips = lambda cycled: spark.createDataFrame(
        [(i, 1.0, "Male", "16.59", 1, 2, cycled) for i in range(5)],
        "TripID long, TripDisIncSW double, Sex string, Age string, TripPurpose_B04ID int, CarAccess_B01ID int, Cycled int")
    assert fit_cycling_choice(trips(0)) is None and fit_cycling_choice(trips(1)) is None
    assert fit_cycling_choice(trips(1).where("TripID < 0")) is None
