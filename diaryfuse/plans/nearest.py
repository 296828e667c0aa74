"""The fusion with a third tier, so that nobody is left out: the most similar respondents of all.

People without a donor in either match tier are few, and they are matched as cells of categories, not one by
one. Among all donors at the smallest distance one is drawn in proportion to its weight, in two steps: a donor cell by its total
weight, then a donor of that cell as in the other tiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.operators.hotdeck import DrawSettings, donor_cells, draw_donors, seed_sql, uniform_hash_sql
from diaryfuse.operators.nearest_cells import UNKNOWN, KeyDistance, nearest_cells
from diaryfuse.plans.fusion import FusionResult, _recipient_frame, _tiered_draws, _written_cells, donated_values, eligible_donors
from diaryfuse.schemas import DONATED_COLUMNS, FUSED_COLUMNS

NEAREST_TIER = 3
NEAREST_FUSED_COLUMNS = [c for name in FUSED_COLUMNS for c in ([name, "distance"] if name == "match_tier" else [name])]

#: By recipient key. Four walking bins apart count as much as another sex, and so does an age 12 bands away.
DISTANCES = (
    KeyDistance("Sex_B01ID", 12), KeyDistance("EthGroupTS_B02ID", 12), KeyDistance("BicycleFreq_B01ID", 12),
    KeyDistance("bin_WalkTime_h", 4, stepwise=True), KeyDistance("HHoldGOR_B02ID", 12), KeyDistance("Age_B01ID", 1, stepwise=True),
)


def fuse_with_nearest(recipients: DataFrame, donors: DataFrame, seed: int | None = None, config: SurveyConfig = DEFAULT_CONFIG,
                      distances: tuple[KeyDistance, ...] = DISTANCES, settings: DrawSettings = DrawSettings()) -> FusionResult:
    """Every recipient with the values of one respondent; tiers 1 and 2 have the donors that the plain fusion gives them.

    In tier 3, ``distance`` is that to the nearest donors, null in the other tiers. ``coverage`` counts the
    recipients of each tier (``match_tier`` null: no donor has a positive weight at all).
    """
    seed = config.seed if seed is None else seed
    picks, tiered = _tiered_draws(_recipient_frame(recipients, config), donors, seed, config, settings=settings)
    keys = [d.key for d in distances]
    of_donor = {r: d for t in config.tiers for r, d in t.keys}
    coded = lambda name: f"CAST(IF({name} >= 0, {name}, {UNKNOWN}) AS INT)"  # null and negative codes are unknown
    left = tiered.where("_tier IS NULL").drop("_tier").selectExpr("*", *[f"{coded(k)} AS _r_{k}" for k in keys])
    pool = eligible_donors(donors, config).selectExpr("*", *[f"{coded(of_donor[k])} AS _c_{k}" for k in keys])
    cell = [f"_c_{k}" for k in keys]
    offered = _written_cells(donor_cells(pool, cell, config.weight_column)).selectExpr(*[f"_c_{k} AS {k}" for k in keys], "_total")
    wanted = left.selectExpr(*[f"_r_{k} AS {k}" for k in keys]).distinct()
    found = nearest_cells(wanted, offered, distances)
    # Each nearest cell gets its share of the weight up to it, in the order of its keys.
    found = _written_cells(found.selectExpr(*[f"{k} AS _r_{k}" for k in keys], "distance", "array_sort(nearest) AS nearest").selectExpr(
        "*", "aggregate(nearest, array(0D), (sums, c) -> concat(sums, array(element_at(sums, -1) + CAST(c._total AS DOUBLE)))) AS _sums"))
    draw = uniform_hash_sql(seed_sql(seed), "'cell'", "IndividualID")
    placed = left.join(found, [f"_r_{k}" for k in keys]).withColumn(
        "_cell", F.expr(f"nearest[greatest(0, least(size(nearest), size(filter(_sums, s -> s <= {draw} * element_at(_sums, -1)))) - 1)]"))
    placed = placed.selectExpr(*[c for c in left.columns if not c.startswith("_r_")], "distance", *[f"_cell.{k} AS _c_{k}" for k in keys])
    drawn = draw_donors(placed, pool, cell, cell, config.weight_column, seed, recipient_id="IndividualID", donor_values=DONATED_COLUMNS,
                        tie_cols=["id"], stream=NEAREST_TIER, settings=settings)
    third = donated_values(drawn).selectExpr("*", f"{NEAREST_TIER} AS match_tier").selectExpr(*NEAREST_FUSED_COLUMNS)
    first = donated_values(picks).selectExpr("*", "CAST(NULL AS INT) AS distance").selectExpr(*NEAREST_FUSED_COLUMNS)
    coverage = tiered.join(found.select(*[f"_r_{k}" for k in keys], F.lit(NEAREST_TIER).alias("_third")),
                           [F.expr(f"{coded(k)} = _r_{k}") for k in keys], "left").groupBy(
        F.coalesce("_tier", "_third").alias("match_tier")).agg(F.count("*").alias("recipients"))
    return FusionResult(fused=first.unionByName(third), coverage=coverage)
