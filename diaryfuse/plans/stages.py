"""Stage extracts and per-trip walking and cycling totals.

Stages are joined to their trip to learn its purpose; walk, utility-walk and
cycle stages are summed per trip. The baseline path needs no join before the
sums: all stages of a trip share the trip's purpose, so the purpose test moves
to the trip level and a single aggregate over the stages, clustered by
``TripID``, gives all six totals.

Distances are summed as exact decimals and returned as doubles, so a total
does not depend on the order in which partitions add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.schemas import STAGE_TOTAL_COLUMNS

TRIP_STAGE_COLUMNS = ["StageID", "TripID", "IndividualID", "StageMode_B04ID", "StageDistance", "StageTime",
                      "TripPurpose_B01ID"]
EXACT_DISTANCE = "DECIMAL(38,9)"


def join_trip_stages(stages: DataFrame, trips: DataFrame) -> DataFrame:
    """Each stage with its trip's purpose; stages whose trip is unknown are dropped."""
    purposes = trips.selectExpr("TripID", "TripPurpose_B01ID")
    return stages.join(purposes, "TripID", "inner").selectExpr(*TRIP_STAGE_COLUMNS)


def walk_condition(config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return f"StageMode_B04ID = {config.walk_stage_mode}"


def utility_candidate_condition(config: SurveyConfig = DEFAULT_CONFIG) -> str:
    """Walk stages long enough to count as utility walking (purpose not yet tested)."""
    return f"({walk_condition(config)} AND StageTime > {config.utility_walk_min_minutes})"


def utility_walk_condition(config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return f"({utility_candidate_condition(config)} AND TripPurpose_B01ID <> {config.just_walk_purpose})"


def cycle_condition(config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return f"StageMode_B04ID = {config.cycle_stage_mode}"


def select_walk_stages(trip_stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return trip_stages.where(walk_condition(config))


def select_utility_walk_stages(trip_stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Walk stages over the minimum length on trips not made for walking's own sake."""
    return trip_stages.where(utility_walk_condition(config))


def select_cycle_stages(trip_stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return trip_stages.where(cycle_condition(config)).drop("TripPurpose_B01ID")


def _sums(prefix: str, condition: str | None) -> list:
    """Distance and minutes totals, over the rows meeting ``condition`` (all rows if None)."""
    when = (lambda v: f"CASE WHEN {condition} THEN {v} END") if condition else (lambda v: v)
    return [
        F.expr(f"CAST(sum({when(f'CAST(StageDistance AS {EXACT_DISTANCE})')}) AS DOUBLE)").alias(f"{prefix}Distance"),
        F.expr(f"sum({when('StageTime')})").alias(f"{prefix}Time"),
    ]


def walk_totals_per_trip(trip_stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return select_walk_stages(trip_stages, config).groupBy("TripID").agg(*_sums("SumWStage", None))


def utility_walk_totals_per_trip(trip_stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return select_utility_walk_stages(trip_stages, config).groupBy("TripID").agg(*_sums("SumutilWStage", None))


def cycle_totals_per_trip(trip_stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return trip_stages.where(cycle_condition(config)).groupBy("TripID").agg(*_sums("SumCStage", None))


def six_total_aggregates(config: SurveyConfig = DEFAULT_CONFIG, utility: str | None = None,
                         utility_prefix: str = "SumutilWStage") -> list:
    """The six per-trip totals as conditional aggregates, NULL where a trip has no such stage."""
    utility = utility or utility_walk_condition(config)
    return (_sums("SumWStage", walk_condition(config)) + _sums(utility_prefix, utility)
            + _sums("SumCStage", cycle_condition(config)))


def stage_totals_per_trip(trip_stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """All six totals per trip with at least one stage; NULL where it has no stage of a kind."""
    return trip_stages.groupBy("TripID").agg(*six_total_aggregates(config))


def stage_sums_by_trip(stages: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The six totals straight from the stages, before any join.

    The utility-walk totals here leave out the purpose test
    (``_SumCandWStage*``); :func:`attach_stage_totals` applies it per trip.
    Only walk and cycle stages count, so the others are left out where the stages are
    read, before they are shuffled; a trip with no such stage has no row here.
    """
    counted = stages.where(f"{walk_condition(config)} OR {cycle_condition(config)}")
    return counted.groupBy("TripID").agg(
        *six_total_aggregates(config, utility_candidate_condition(config), "_SumCandWStage"))


def attach_stage_totals(trips: DataFrame, sums: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips (all their columns) with the six totals, 0 where a trip has none.

    ``sums`` comes from :func:`stage_sums_by_trip`. A left join: no trip is lost.
    """
    counted = f"TripPurpose_B01ID <> {config.just_walk_purpose}"
    joined = trips.join(sums, "TripID", "left")
    return joined.selectExpr(
        *[f"`{c}`" for c in trips.columns],
        "CAST(coalesce(SumWStageDistance, 0) AS DOUBLE) AS SumWStageDistance",
        "CAST(coalesce(SumWStageTime, 0) AS BIGINT) AS SumWStageTime",
        f"CAST(coalesce(CASE WHEN {counted} THEN _SumCandWStageDistance END, 0) AS DOUBLE) AS SumutilWStageDistance",
        f"CAST(coalesce(CASE WHEN {counted} THEN _SumCandWStageTime END, 0) AS BIGINT) AS SumutilWStageTime",
        "CAST(coalesce(SumCStageDistance, 0) AS DOUBLE) AS SumCStageDistance",
        "CAST(coalesce(SumCStageTime, 0) AS BIGINT) AS SumCStageTime",
    )


def fill_missing_stage_totals(df: DataFrame) -> DataFrame:
    """Replace NULL totals with 0; other values unchanged."""
    return df.fillna(0, subset=[c for c in STAGE_TOTAL_COLUMNS if c in df.columns])


def orphan_stages(stages: DataFrame, trips: DataFrame) -> DataFrame:
    """Stage rows whose ``TripID`` matches no trip."""
    return stages.join(trips.selectExpr("TripID"), "TripID", "left_anti")


def orphan_stage_counts(orphans: DataFrame) -> DataFrame:
    """Per survey year: orphan stage rows and distinct missing trips."""
    return orphans.groupBy("SurveyYear").agg(F.expr("count(1) AS orphan_stages"),
                                             F.expr("count(DISTINCT TripID) AS orphan_trips"))


def check_trip_stage_counts(trips: DataFrame, stages: DataFrame) -> DataFrame:
    """Trips whose number of distinct stage sequence numbers differs from ``NumStages``."""
    found = stages.groupBy("TripID").agg(F.expr("count(DISTINCT StageSeq) AS found"))
    checked = trips.selectExpr("TripID", "NumStages").join(found, "TripID", "left")
    checked = checked.selectExpr("TripID", "NumStages", "CAST(coalesce(found, 0) AS BIGINT) AS found")
    return checked.where("NumStages IS NULL OR found <> NumStages")
