"""Standard errors of weighted statistics by resampling area clusters.

The people of a year are first summed to (cluster, minutes) rows, as activity is in whole minutes. Blocks of
clusters are then resampled by themselves: how many of a resample's draws fall into each block
comes from a generator that every task repeats, and the block's own draws from one of its own. Together they are
exactly draws with replacement from all clusters, and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.functions.columns import literal
from diaryfuse.session import new_work_dir
from diaryfuse.sources.sinks import write_and_read_back

MEASURES = (("walk_h", "WalkTime"), ("cycle_h", "CycleTime"))
#: Name and quantile; the mean has none.
STATISTICS = (("mean", None), ("median", 0.5))
CLUSTERS_PER_BLOCK = 2048
#: Resamples whose sums are brought together in one task.
RESAMPLES_PER_GROUP = 50

_KEYS = "SurveyYear int, measure string, statistic string"
_PARTIAL = f"{_KEYS}, part int, resample int, sums array<double>"


def _draws(seed: int, year: int, clusters: int, block: int, per_block: int, resamples: int) -> np.ndarray:
    """How often each cluster of a block comes in each resample: a row for each resample."""
    blocks = -(-clusters // per_block)
    sizes = np.full(blocks, per_block)
    sizes[-1] = clusters - per_block * (blocks - 1)
    dealt = np.random.default_rng([seed, year]).multinomial(clusters, sizes / clusters, size=resamples)[:, block]
    own = np.random.default_rng([seed, year, block])
    return np.stack([own.multinomial(n, np.full(sizes[block], 1 / sizes[block])) for n in dealt.tolist()])


def _resampled(rows: pa.Table, seed: int, per_block: int, resamples: int) -> pa.Table:
    """Sums of one block in each resample: weight and weighted minutes for the mean, weight by step for a quantile."""
    year, measure, statistic, clusters, block, steps = (rows.column(c)[0].as_py() for c in (
        "SurveyYear", "measure", "statistic", "clusters", "block", "steps"))
    cluster = rows.column("cluster").to_numpy() - block * per_block
    weight, minutes = rows.column("weight").to_numpy(), rows.column("minutes").to_numpy()
    draws = _draws(seed, year, clusters, block, per_block, resamples).astype(float)
    table = np.zeros((draws.shape[1], 2 if statistic == "mean" else steps))
    if statistic == "mean":
        np.add.at(table, (cluster, 0), weight)
        np.add.at(table, (cluster, 1), weight * minutes)
    else:
        np.add.at(table, (cluster, rows.column("step").to_numpy()), weight)
    sums = draws @ table
    count = np.arange(resamples)
    return pa.table([pa.array([year] * resamples, pa.int32()), pa.array([measure] * resamples), pa.array([statistic] * resamples),
                     pa.array(count // RESAMPLES_PER_GROUP, pa.int32()), pa.array(count, pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))],
                    [c.split()[0] for c in _PARTIAL.split(", ")])


def _values(rows: pa.Table) -> pa.Table:
    """The statistic in each resample, from the sums of all blocks."""
    year, measure, statistic, quantile = (rows.column(c)[0].as_py() for c in ("SurveyYear", "measure", "statistic", "quantile"))
    minutes = np.array(rows.column("minutes_of_step")[0].as_py() or [], float)
    numbers, place = np.unique(rows.column("resample").to_numpy(), return_inverse=True)
    parts = np.stack(rows.column("sums").to_numpy(zero_copy_only=False))
    sums = np.zeros((numbers.size, parts.shape[1]))
    np.add.at(sums, place, parts)
    if quantile is None:
        found = sums[:, 1] / sums[:, 0]
    else:
        upto = np.cumsum(sums, axis=1)
        found = minutes[np.minimum((upto < quantile * upto[:, -1:] * (1 - 1e-12)).sum(axis=1), minutes.size - 1)]
    return pa.table([pa.array([year] * numbers.size, pa.int32()), pa.array([measure] * numbers.size), pa.array([statistic] * numbers.size),
                     pa.array(found / 60)], ["SurveyYear", "measure", "statistic", "value"])


def bootstrap_standard_errors(person_activity: DataFrame, individuals: DataFrame, households: DataFrame, resamples: int = 1000,
                              seed: int = 42, statistics: Sequence[tuple[str, float | None]] = STATISTICS,
                              clusters_per_block: int = CLUSTERS_PER_BLOCK) -> DataFrame:
    """Weighted statistics of weekly walking and cycling hours by survey year, with errors from resampled clusters.

    ``statistics`` are names with a quantile between 0 and 1; ``mean`` has None. A quantile is the smallest value up to which
    people have at least that share of the weight. People without a positive weight are left out. Each resample draws as
    many clusters (``PSUID``) as the year has; a year with one cluster has no error.

    For quantiles, steps are single minutes only around the quantile; ten standard errors of the share away from it,
    all weight counts as one step, so their number does not grow with the survey.
    """
    spark = person_activity.sparkSession
    work = new_work_dir(spark, "bootstrap")
    people = (person_activity.select("IndividualID", "HouseholdID", *[c for _, c in MEASURES])
              .join(individuals.select("IndividualID", "SurveyYear", "W2"), "IndividualID")
              .join(households.select("HouseholdID", "PSUID"), "HouseholdID").where("W2 > 0 AND NOT isnan(W2)"))
    stacked = ", ".join(f"'{name}', {column}" for name, column in MEASURES)
    cells = write_and_read_back(spark, people.selectExpr("SurveyYear", "PSUID", "W2", f"stack({len(MEASURES)}, {stacked}) AS (measure, minutes)").groupBy(
        "SurveyYear", "PSUID", "measure", "minutes").agg(F.sum("W2").alias("weight"), F.count("*").alias("people")), f"{work}/cells")

    # One row for each cluster, then for each minute of a year: both small beside the people.
    first = cells.where(f"measure = '{MEASURES[0][0]}'").groupBy("SurveyYear", "PSUID").agg(F.sum("weight").alias("w"), F.sum("people").alias("n"))
    year = "OVER (PARTITION BY SurveyYear)"
    numbered = write_and_read_back(spark, first.selectExpr(
        "SurveyYear", "PSUID", "row_number() OVER (PARTITION BY SurveyYear ORDER BY PSUID) - 1 AS cluster", f"count(1) {year} AS clusters",
        f"sum(n) {year} AS people", f"5 * sqrt(sum(w * w) {year}) / sum(w) {year} AS reach"), f"{work}/clusters")
    years = numbered.select("SurveyYear", "clusters", "people", "reach").distinct()
    each = lambda some: "inline(array({}))".format(", ".join(
        f"struct({literal(n)} AS statistic, CAST({'NULL' if q is None else float(q)} AS DOUBLE) AS quantile)" for n, q in some))
    minutes = cells.groupBy("SurveyYear", "measure", "minutes").agg(F.sum("weight").alias("weight"))
    scale = "PARTITION BY SurveyYear, measure"
    shares = minutes.selectExpr("*", f"sum(weight) OVER ({scale} ORDER BY minutes) / sum(weight) OVER ({scale}) AS upto",
                                f"sum(weight * minutes) OVER ({scale}) / sum(weight) OVER ({scale}) AS mean").join(years, "SurveyYear").selectExpr("*", each(statistics))
    inside = "CASE WHEN upto < quantile - reach THEN 0 WHEN upto - weight_share > quantile + reach THEN 2 ELSE 1 END"
    stepped = shares.withColumn("weight_share", F.expr(f"weight / sum(weight) OVER ({scale}, statistic)")).selectExpr(
        "SurveyYear", "measure", "statistic", "quantile", "minutes", "upto", "mean",
        f"dense_rank() OVER ({scale}, statistic ORDER BY CASE {inside} WHEN 0 THEN -1 WHEN 1 THEN minutes ELSE double('infinity') END) - 1 AS step")
    steps = write_and_read_back(spark, stepped, f"{work}/steps")
    estimates = steps.groupBy("SurveyYear", "measure", "statistic", "quantile").agg(
        F.expr("coalesce(min(CASE WHEN upto >= quantile * (1 - 1e-12) THEN minutes END), max(mean)) / 60 AS estimate"),
        F.expr("CAST(max(step) + 1 AS INT) AS steps"),
        F.expr("transform(array_sort(collect_set(CASE WHEN quantile IS NOT NULL THEN struct(step, minutes) END)), s -> s) AS _minutes"))
    estimates = write_and_read_back(spark, estimates.selectExpr(
        "* EXCEPT (_minutes)", "transform(sequence(0, steps - 1), k -> array_max(transform(filter(_minutes, s -> s.step = k), s -> s.minutes))) AS minutes_of_step"),
        f"{work}/estimates")

    means = [s for s in statistics if s[1] is None]
    quantiles = cells.join(steps.where("quantile IS NOT NULL").select("SurveyYear", "measure", "minutes", "statistic", "quantile", "step"),
                           ["SurveyYear", "measure", "minutes"])
    summed = quantiles.unionByName(cells.selectExpr("*", "0 AS step", each(means))) if means else quantiles
    rows = summed.join(numbered.drop("people", "reach"), ["SurveyYear", "PSUID"]).join(
        estimates.select("SurveyYear", "measure", "statistic", "steps"), ["SurveyYear", "measure", "statistic"]).withColumn(
        "block", F.expr(f"CAST(cluster div {int(clusters_per_block)} AS INT)"))
    sums = rows.groupBy("SurveyYear", "measure", "statistic", "block").applyInArrow(
        lambda table: _resampled(table, seed, clusters_per_block, resamples), _PARTIAL)
    values = sums.join(estimates.select("SurveyYear", "measure", "statistic", "quantile", "minutes_of_step"), ["SurveyYear", "measure", "statistic"]).groupBy(
        "SurveyYear", "measure", "statistic", "part").applyInArrow(_values, f"{_KEYS}, value double")
    errors = values.groupBy("SurveyYear", "measure", "statistic").agg(F.expr("stddev_pop(value) AS se"))
    return estimates.join(errors, ["SurveyYear", "measure", "statistic"]).join(years, "SurveyYear").selectExpr(
        "SurveyYear", "measure", "statistic", "people", "clusters", "estimate", "CASE WHEN clusters > 1 THEN se END AS se")
