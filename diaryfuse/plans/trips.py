"""The trip baseline: adults' trips in England with context, flags, labels and totals.

Plan, in data-flow order:

1. per-trip stage totals from the stages alone (one shuffle of the stages,
   clustered by ``TripID``), left-joined to the trips;
2. the household's region through the trip's own ``HouseholdID``, then the
   person's attributes (inner joins; England only);
3. ``cyclist`` per person, a window over the person's trips of the week;
4. labels and scenario placeholders (narrow projections);
5. consecutive ``TripID`` numbers in ``(copy_no, source_trip_id)`` order, from
   one range partitioning (see ``operators.dense_ids``); short walks are
   counted seven times by numbering the originals and the short walks once
   each and expanding the copies arithmetically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions import survey
from diaryfuse.operators.dense_ids import RowOrder
from diaryfuse.operators.groups import flag_any_in_group
from diaryfuse.operators.replicate import replicate_rows
from diaryfuse.plans.cohort import SurveyCohort, filter_regions
from diaryfuse.plans.stages import attach_stage_totals, stage_sums_by_trip
from diaryfuse.schemas import TRIP_BASELINE_COLUMNS, TRIP_COLUMNS, TRIP_PERSON_COLUMNS

CONTEXT_COLUMNS = ["TripID"] + [c for c in TRIP_COLUMNS if c != "TripID"] + TRIP_PERSON_COLUMNS + ["HHoldGOR_B02ID"]


def project_trip_columns(trips: DataFrame) -> DataFrame:
    """The 26 trip columns the baseline uses."""
    return trips.selectExpr(*TRIP_COLUMNS)


def _with_context(trips: DataFrame, people: DataFrame, households: DataFrame) -> DataFrame:
    """Trips (all their columns) with household region and the six person columns."""
    regions = households.selectExpr("HouseholdID", "HHoldGOR_B02ID")
    persons = people.selectExpr("IndividualID", *TRIP_PERSON_COLUMNS)
    return trips.join(regions, "HouseholdID", "inner").join(persons, "IndividualID", "inner")


def join_trip_context(trips: DataFrame, people: DataFrame, households: DataFrame) -> DataFrame:
    """Each cohort trip with its person's attributes and its household's region.

    The household is reached through the trip's own ``HouseholdID``; a trip
    whose person or household is unknown is dropped. No region filter here.
    """
    return _with_context(trips, people, households).selectExpr(*CONTEXT_COLUMNS)


def add_scenario_columns(df: DataFrame) -> DataFrame:
    """Scenario placeholders ``now_cycle`` = 0 and ``Pcyc`` = 0.0; nothing updates them."""
    return df.withColumns({"now_cycle": F.expr("0"), "Pcyc": F.expr("0D")})


def flag_cyclists(trips: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """``Cycled`` per trip and ``cyclist`` on every trip of a person with a cycled trip."""
    flagged = trips.withColumn("Cycled", survey.flag_cycled("MainMode_B03ID", config))
    return flag_any_in_group(flagged, "IndividualID", "Cycled", "cyclist")


def add_labels(df: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """``Sex``, ``Age`` and their concatenation ``agesex``."""
    return df.withColumns({
        "Sex": survey.label_sex("Sex_B01ID", config),
        "Age": survey.label_age_group("Age_B01ID", config),
        "agesex": survey.label_age_sex("Age_B01ID", "Sex_B01ID", config),
    })


def replicate_short_walks(trips: DataFrame, config: SurveyConfig = DEFAULT_CONFIG,
                          extra: int | None = None) -> DataFrame:
    """Short walks are recorded on one diary day in seven: give each ``extra`` more copies."""
    extra = config.short_walk_extra_copies if extra is None else extra
    return replicate_rows(trips, f"MainMode_B03ID = {config.short_walk_mode}", extra)


def renumber_trips(trips: DataFrame, config: SurveyConfig = DEFAULT_CONFIG,
                   extra: int | None = None) -> DataFrame:
    """Replicate short walks and number all rows 1..N in ``(copy_no, source_trip_id)`` order.

    Originals come first in ``TripID`` order, then each block of copies in
    the same order. Only the originals are ordered (one range partitioning);
    copy ``c`` of the short walk ranked ``r`` among short walks gets
    ``N + (c - 1) * S + r``, with ``N`` trips and ``S`` short walks.
    ``source_trip_id`` keeps the link to the trip and its stages.
    """
    extra = config.short_walk_extra_copies if extra is None else extra
    order = RowOrder(trips.withColumnRenamed("TripID", "source_trip_id"), ["source_trip_id"])
    rest = [c for c in trips.columns if c != "TripID"]
    originals = order.number("TripID").selectExpr("TripID", "source_trip_id", "0 AS copy_no", *rest)
    if extra == 0:
        return originals
    walks = order.number("_rank", total_col="_short", where=f"MainMode_B03ID = {config.short_walk_mode}",
                         all_total_col="_trips")
    copies = walks.selectExpr(
        f"explode(sequence(1, {int(extra)})) AS copy_no", "*"
    ).selectExpr(
        "_trips + CAST(copy_no - 1 AS BIGINT) * _short + _rank AS TripID", "source_trip_id", "copy_no", *rest)
    return originals.unionByName(copies)


def england_trips_with_totals(cohort: SurveyCohort, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cohort's trips in England with context and stage totals, each trip once (no copies)."""
    trips = attach_stage_totals(project_trip_columns(cohort.trips), stage_sums_by_trip(cohort.stages, config),
                                config)
    households = filter_regions(cohort.households, config.region_below)
    return _with_context(trips, cohort.people, households)


def copies_per_trip_sql(config: SurveyConfig = DEFAULT_CONFIG) -> str:
    """How many baseline rows a trip gives: short walks 1 + extra, others 1."""
    return (f"CASE WHEN MainMode_B03ID = {config.short_walk_mode} "
            f"THEN {1 + int(config.short_walk_extra_copies)} ELSE 1 END")


def build_trip_baseline(cohort: SurveyCohort, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 44-column trip baseline plus ``source_trip_id`` and ``copy_no``.

    Rows are the cohort's trips in England, short walks seven times; every
    copy carries its trip's stage totals.
    """
    context = flag_cyclists(england_trips_with_totals(cohort, config), config)
    context = add_labels(add_scenario_columns(context), config)
    numbered = renumber_trips(context, config)
    return numbered.selectExpr(*TRIP_BASELINE_COLUMNS)
