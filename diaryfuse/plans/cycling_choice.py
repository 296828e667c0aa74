"""A model of a trip's chance of being cycled, from its distance and purpose and the person who makes it.

Logistic regression by Newton's method. Equal trips are counted first; each step then adds up the slopes and curvatures
over these rows in Spark, and only one number for each pair of terms comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions.columns import literal
from diaryfuse.session import new_work_dir
from diaryfuse.sources.sinks import write_and_read_back

CODES = (("purpose", "TripPurpose_B04ID"), ("car", "CarAccess_B01ID"))


@dataclass(frozen=True)
class Choice:
    """``terms`` as SQL by name, their ``weights`` and ``errors``; ``trips`` used; ``trace``: the largest slope before each step."""

    terms: dict[str, str]
    weights: np.ndarray
    errors: np.ndarray
    trips: int
    converged: bool
    trace: list[float]

    def chance_sql(self) -> str:
        total = " + ".join(f"{float(w)!r}D * {sql}" for w, sql in zip(self.weights, self.terms.values()))
        return f"1 / (1 + exp(-({total})))"


def _sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Log-likelihood, slopes and curvatures of a partition's rows, each with its place."""
    size = weights.size
    total = np.zeros(1 + size + size * size)
    for batch in batches:
        x = np.stack([batch.column(f"x{i}").to_numpy() for i in range(size)], axis=1)
        cycled, count = batch.column("cycled").to_numpy(), batch.column("count").to_numpy()
        score = x @ weights
        chance = np.exp(-np.logaddexp(0, -score))
        total[0] += (cycled * score - count * np.logaddexp(0, score)).sum()
        total[1:1 + size] += (cycled - count * chance) @ x
        total[1 + size:] += ((x * (count * chance * (1 - chance))[:, None]).T @ x).ravel()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["place", "value"])


def fit_cycling_choice(baseline: DataFrame, config: SurveyConfig = DEFAULT_CONFIG, steps: int = 50) -> Choice | None:
    """Fit the model on the trips of the baseline whose distance, sex, purpose and car access are known.

    The fit maximises the log-likelihood less half the sum of squared weights, the intercept's not included, so it exists even if
    a term tells all. None if no trip is cycled, or every one.
    """
    spark = baseline.sparkSession
    used = known_trips(baseline)
    codes = {name: sorted(r[0] for r in used.select(column).distinct().collect()) for name, column in CODES}  # a codebook's list
    terms = {"intercept": "1D", "distance": "TripDisIncSW", "female": f"CAST(Sex = {literal(dict(config.sex_labels)[2])} AS DOUBLE)",
             "60plus": f"CAST(coalesce(Age = {literal(config.old_label)}, FALSE) AS DOUBLE)"}
    terms |= {f"{name}_{code}": f"CAST({column} = {code} AS DOUBLE)" for name, column in CODES for code in codes[name][1:]}
    columns = [f"x{i}" for i in range(len(terms))]
    rows = write_and_read_back(spark, used.selectExpr("Cycled", *[f"{sql} AS {c}" for c, sql in zip(columns, terms.values())]).groupBy(*columns).agg(
        F.expr("CAST(sum(Cycled) AS DOUBLE) AS cycled"), F.expr("CAST(count(1) AS DOUBLE) AS count")), f"{new_work_dir(spark, 'cycling_choice')}/trips")
    trips, cycled = rows.agg(F.sum("count"), F.sum("cycled")).first()
    if not cycled or cycled == trips:
        return None
    size, ridge = len(terms), np.ones(len(terms))
    ridge[0] = 0

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        found = rows.mapInArrow(partial(_sums, weights=weights), "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        sums = np.array([v for _, v in sorted(map(tuple, found))])
        return (sums[0] - (ridge * weights ** 2).sum() / 2, sums[1:1 + size] - ridge * weights,
                sums[1 + size:].reshape(size, size) + np.diag(ridge))

    weights = np.zeros(size)
    weights[0] = np.log(cycled / (trips - cycled))
    value, slope, curve = at(weights)
    trace, converged = [], False
    for _ in range(steps):
        step = np.linalg.solve(curve, slope)
        trace.append(float(np.abs(slope).max()))
        if slope @ step < 1e-14 * trips:
            converged = True
            break
        for _ in range(30):  # a step too far is halved
            tried = at(weights + step)
            if tried[0] >= value - 1e-12 * abs(value):
                break
            step = step / 2
        weights, (value, slope, curve) = weights + step, tried
    return Choice(terms, weights, np.sqrt(np.diag(np.linalg.inv(curve))), int(trips), converged, trace)


def known_trips(baseline: DataFrame) -> DataFrame:
    """Baseline rows that the model can use."""
    known = " AND ".join(f"{c} IS NOT NULL" for c in ["Sex", *(column for _, column in CODES)])
    return baseline.where(f"{known} AND abs(TripDisIncSW) < double('infinity')")
