"""Expected accuracy of the hot deck for each match tier, measured on the donor survey itself.

Every respondent in turn is the recipient and the others are its donors. Instead of drawing,
each possible donor counts with its chance, so the result is exact and repeatable. No
pairs are listed: respondents are summed to their distinct values within a match cell, and
sums over pairs follow from running sums along these values. What a respondent would take from
rows with its own id is computed in the same way and subtracted; where an id has one row only, that is
the row paired with itself, which needs no match cell of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.operators.dense_ids import RowOrder
from diaryfuse.operators.hotdeck import decimal_weight_sql
from diaryfuse.plans.fusion import BALANCE_VALUES, donated_values
from diaryfuse.session import new_work_dir
from diaryfuse.sources.sinks import write_and_read_back

#: A variance below this share of the mean square is rounding error.
_ROUNDING = 1e-12


def _with_match_tier(donors: DataFrame, config: SurveyConfig) -> DataFrame:
    """Respondents with their weight ``_w``, the weight ``_others<tier>`` of donors with another id, and ``match_tier``.

    ``_shared`` tells whether other rows have the same id.
    """
    weight = config.weight_column
    rows = donated_values(donors).withColumn(
        "_w", F.expr(f"CASE WHEN {weight} > 0 AND NOT isnan({weight}) THEN {decimal_weight_sql(weight)} END"))
    weighted, whens = rows.where("_w IS NOT NULL"), []
    for tier in sorted(config.tiers, key=lambda t: t.tier):
        keys, t = tier.donor_keys, tier.tier
        own = weighted.groupBy(*keys, "id").agg(F.expr("count(1) AS _own_n"), F.expr("sum(_w) AS _own_w"))
        cell = own.groupBy(*keys).agg(F.expr("sum(_own_n) AS _n"), F.expr("sum(_own_w) AS _cell_w"))
        rows = rows.join(cell, keys, "left").join(own, [*keys, "id"], "left").withColumn(
            f"_others{t}", F.expr("CASE WHEN _n > coalesce(_own_n, 0) "
                                  "THEN CAST(_cell_w - coalesce(_own_w, 0) AS DOUBLE) END"))
        rows = rows.drop("_n", "_cell_w", "_own_n", "_own_w")
        whens.append(f"WHEN _others{t} IS NOT NULL THEN {t}")
    repeated = donors.groupBy("id").agg(F.expr("count(1) > 1 AS _shared")).where("_shared")
    return rows.withColumn("match_tier", F.expr(f"CASE {' '.join(whens)} END")).join(repeated, "id", "left").withColumn(
        "_shared", F.expr("id IS NULL OR _shared IS NOT NULL"))


def _values(rows: DataFrame, config: SurveyConfig, own: int) -> DataFrame:
    """Each known value ``y`` of the respondents with its match cell ``g``, weight ``_w`` and share ``r``.

    A recipient's share is one over the weight of its donors. With ``own`` = 1 a cell holds the rows of one id only.
    """
    tiers = sorted(config.tiers, key=lambda t: t.tier)
    names = list(dict.fromkeys(k for t in tiers for k in t.donor_keys))
    groups = []
    for matched, tier in dict.fromkeys((t.tier, s.tier) for t in tiers for s in (t, tiers[-1])):
        keys = next(t.donor_keys for t in tiers if t.tier == tier)
        cell = ", ".join(f"{k if k in keys else 0} AS k{i}" for i, k in enumerate(names))
        known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        groups += [f"""CASE WHEN {known} THEN struct(
            struct({matched} AS matched, {tier} AS tier, '{value}' AS value, {cell}, {own} AS own, {"id" if own else "0L"} AS id) AS g,
            {value} AS y, CASE WHEN match_tier = {matched} THEN 1D / _others{tier} END AS r) END"""
                   for value in BALANCE_VALUES]
    return (rows.selectExpr("_w", f"explode(array({', '.join(groups)})) AS v").selectExpr("_w", "v.*")
            .where("y IS NOT NULL AND NOT isnan(y)"))


def _value_sums(rows: DataFrame, config: SurveyConfig) -> DataFrame:
    """Donors' weights ``w`` and recipients' shares ``r`` per match cell ``g`` and distinct value ``y``.

    Each cell comes once whole and once for each id in it that several rows have (``g.own`` = 1).
    """
    return (_values(rows, config, 0).union(_values(rows.where("_shared"), config, 1)).groupBy("g", "y")
            .agg(F.expr("coalesce(CAST(sum(_w) AS DOUBLE), 0D) AS w"), F.expr("coalesce(sum(r), 0D) AS r"),
                 F.expr("count(_w) AS donors"), F.expr("count(r) AS recipients")))


def _single_sums(rows: DataFrame, config: SurveyConfig) -> DataFrame:
    """What :func:`_pair_sums` gives for ids of one row, which are paired with themselves; summed over all of them."""
    chance = "r * CAST(_w AS DOUBLE)"
    sums = {"pairs": "1", "chance": chance, "own": f"{chance} * y", "given": f"{chance} * y", "own2": f"{chance} * y * y",
            "given2": f"{chance} * y * y", "product": f"{chance} * y * y", "apart": "0D"}
    single = _values(rows.where("NOT _shared"), config, 1).where("r IS NOT NULL AND _w IS NOT NULL")
    return single.groupBy("g.matched", "g.tier", "g.value").agg(*[F.expr(f"-sum({sql}) AS {c}") for c, sql in sums.items()])


def _pair_sums(values: DataFrame) -> DataFrame:
    """Per cell ``g``, sums over all pairs of a recipient and a donor, each pair counted by its chance.

    The values are cut into sorted ranges of similar size. Distances within a range come from
    running sums; those between ranges need only the ranges' totals.
    """
    before = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def distances(r: str, ry: str, w: str, wy: str, order: str) -> str:
        past = {c: f"coalesce(sum({c}) OVER ({order} {before}), 0D)" for c in (r, ry, w, wy)}
        return f"{ry} * {past[w]} - {r} * {past[wy]} + {wy} * {past[r]} - {w} * {past[ry]}"

    ranges = RowOrder(values, ["g", "y"]).frozen.selectExpr("*", "r * y AS ry", "w * y AS wy")
    ranges = ranges.withColumn("apart", F.expr(distances("r", "ry", "w", "wy", "PARTITION BY g, _part ORDER BY y")))
    sums = ["r", "ry", "w", "wy", "apart", "donors", "recipients"]
    totals = ranges.groupBy("g", "_part").agg(
        *[F.sum(c).alias(c) for c in sums], F.expr("sum(ry * y) AS ryy"), F.expr("sum(wy * y) AS wyy"))
    totals = totals.withColumn(
        "apart", F.col("apart") + F.expr(distances("r", "ry", "w", "wy", "PARTITION BY g ORDER BY _part")))
    cells = totals.groupBy("g").agg(*[F.sum(c).alias(c) for c in [*sums, "ryy", "wyy"]])
    return cells.selectExpr(
        "g", "CAST(recipients AS DECIMAL(19, 0)) * donors AS pairs", "r * w AS chance", "ry * w AS own", "r * wy AS given",
        "ryy * w AS own2", "r * wyy AS given2", "ry * wy AS product", "apart")


def fusion_holdout_by_tier(donors: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected error of donated values per match tier, beside that of the last tier's donors for the same people.

    ``donors`` are the harmonised respondents. There is one row for each tier and
    donated value: the ``respondents`` who match in that tier, and over all their possible
    donors, weighted by chance, the means, the mean absolute error and the
    correlation of own and donated value. ``four_key_abs_error`` is the error if the same people took
    all their donors from the fallback tier. Without pairs of known values these are null.
    """
    spark = donors.sparkSession
    rows = write_and_read_back(spark, _with_match_tier(donors, config), f"{new_work_dir(spark, 'holdout')}/respondents")
    signed = [F.expr(f"sum(CASE WHEN g.own = 1 THEN -{c} ELSE {c} END) AS {c}") for c in (
        "pairs", "chance", "own", "given", "own2", "given2", "product", "apart")]
    cells = _pair_sums(_value_sums(rows, config)).groupBy("g.matched", "g.tier", "g.value").agg(*signed)
    sums = cells.unionByName(_single_sums(rows, config)).groupBy("matched", "tier", "value").agg(
        *[F.sum(c).alias(c) for c in cells.columns[3:]]).where("pairs > 0")
    means = sums.selectExpr("matched AS match_tier", "tier", "value", *[f"{c} / chance AS {c}" for c in (
        "own", "given", "own2", "given2", "product", "apart")])
    spread = [f"CASE WHEN {c}2 - {c} * {c} > {_ROUNDING} * {c}2 THEN {c}2 - {c} * {c} END" for c in ("own", "given")]
    drawn = means.where("tier = match_tier").selectExpr(
        "match_tier", "value", "own AS own_mean", "given AS donated_mean", "greatest(apart, 0D) AS mean_abs_error",
        f"(product - own * given) / sqrt(({spread[0]}) * ({spread[1]})) AS corr")
    last = max(t.tier for t in config.tiers)
    fallback = means.where(f"tier = {last}").selectExpr(
        "match_tier", "value", "greatest(apart, 0D) AS four_key_abs_error")
    people = rows.groupBy("match_tier").agg(F.expr("count(1) AS respondents"))
    wanted = spark.createDataFrame([(t.tier, v) for t in config.tiers for v in BALANCE_VALUES],
                                   "match_tier int, value string")
    joined = reduce(lambda a, b: a.join(b, ["match_tier", "value"], "left"), (drawn, fallback),
                    wanted.join(people, "match_tier", "left"))
    return joined.selectExpr("match_tier", "value", "coalesce(respondents, 0L) AS respondents", "own_mean",
                             "donated_mean", "mean_abs_error", "corr", "four_key_abs_error")
