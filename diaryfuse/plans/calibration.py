"""Person weights fitted to the activity survey, so that both surveys describe the same population.

Iterative proportional fitting: the weights are scaled to the activity survey's totals by age band, then by sex,
then by region, again and again until all agree. A person's factor depends only on the three codes, so
the fit works on the totals of their combinations, a table that the codebook bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig

#: Person's key and the respondent's key for the same category.
MARGINS = (("Age_B01ID", "ageband"), ("Sex_B01ID", "male"), ("HHoldGOR_B02ID", "region"))
TOLERANCE = 1e-9  # relative; far below what is asked of the totals


@dataclass(frozen=True)
class Fit:
    """``cells``: the keys with ``factor``; ``totals``: ``margin``, ``code``, ``wanted`` and ``reached``."""

    cells: pd.DataFrame
    totals: pd.DataFrame
    converged: bool


def _shared_categories(people: pd.DataFrame, wanted: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Leave out categories that one side lacks, with everyone in them, until both have the same ones."""
    while True:
        before = len(people) + len(wanted)
        for key in keys:
            both = set(people[key]) & set(wanted[key])
            people, wanted = people[people[key].isin(both)], wanted[wanted[key].isin(both)]
        if len(people) + len(wanted) == before:
            return people, wanted


def fit_margins(people: pd.DataFrame, wanted: pd.DataFrame, keys: list[str], rounds: int = 10_000, tolerance: float = 1e-6) -> Fit:
    """Factors for the cells of ``people`` (``keys``, ``weight``) that give each key's categories the totals of ``wanted``."""
    people, wanted = _shared_categories(people, wanted, keys)
    weights, factor = people["weight"].to_numpy(float), np.ones(len(people))
    codes, totals = [], []
    for key in keys:
        names, code = np.unique(people[key], return_inverse=True)
        codes.append(code)
        totals.append(wanted.groupby(key)["weight"].sum().reindex(names).to_numpy(float))
    reached = lambda: [np.bincount(c, weights * factor, t.size) for c, t in zip(codes, totals)]
    gap = lambda: max((np.abs(r / t - 1).max() for r, t in zip(reached(), totals) if t.size), default=0.0)
    for _ in range(rounds):
        if gap() <= TOLERANCE:
            break
        for code, total in zip(codes, totals):
            factor = factor * (total / np.bincount(code, weights * factor, total.size))[code]
    rows = [(key, int(name), t, r) for key, ts, rs in zip(keys, totals, reached())
            for name, t, r in zip(np.unique(people[key]), ts, rs)]
    return Fit(people[keys].assign(factor=factor), pd.DataFrame(rows, columns=["margin", "code", "wanted", "reached"]), gap() <= tolerance)


def calibrate_person_weights(person_activity: DataFrame, individuals: DataFrame, donors: DataFrame,
                             config: SurveyConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """People with their fitted ``weight``, and the totals by ``margin`` and ``code`` that were wanted and reached.

    People and respondents count if their weight is positive and all three codes are known. ``converged`` is false on
    every row if some total stays more than a millionth away, as can happen if too few codes occur together.
    """
    keys = [k for k, _ in MARGINS]
    known = " AND ".join(f"{k} >= 0" for k in keys)
    positive = lambda c: f"{c} > 0 AND {c} < double('infinity')"
    people = person_activity.select("IndividualID", *keys).join(individuals.select("IndividualID", "W2"), "IndividualID").where(
        f"{known} AND {positive('W2')}")
    wanted = donors.selectExpr(*[f"{d} AS {k}" for k, d in MARGINS], config.weight_column).where(f"{known} AND {positive(config.weight_column)}")
    # At most one row for each combination of codes comes to the driver.
    totals = [table.groupBy(*keys).agg(F.sum(weight).alias("weight")).toPandas() for table, weight in ((people, "W2"), (wanted, config.weight_column))]
    fit = fit_margins(*totals, keys)
    spark = people.sparkSession
    cells = spark.createDataFrame([(*map(int, r[:-1]), float(r[-1])) for r in fit.cells.itertuples(index=False)],
                                  ", ".join([f"{k} int" for k in keys] + ["factor double"]))
    report = spark.createDataFrame([(m, int(c), float(w), float(r)) for m, c, w, r in fit.totals.itertuples(index=False)],
                                   "margin string, code int, wanted double, reached double")
    fitted = people.join(cells, keys).select(
        "IndividualID", *keys, "W2", (F.col("W2") * F.col("factor")).alias("weight"), F.lit(fit.converged).alias("converged"))
    return fitted, report
