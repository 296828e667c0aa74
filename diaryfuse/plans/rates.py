"""Weighted trip statistics: trips and miles per person per week, and mode shares by trip length.

The diary survey's trip weight ``W5`` and short-walk count factor ``JJXSC``
(7 for a short walk, which is recorded on one diary day in seven) give each
trip's weighted count, and ``W5`` times the short-walk-scaled distance ``JD``
its weighted miles; the person weight ``W2`` of every diarist gives the
population it stands for. A diary covers one week, so the ratios are per
person per week.

Trips delivered more than once (rows sharing a ``TripID``) count once. Sums
are exact decimals, so the rates do not depend on how partitions combine.
The aggregates are combined map-side and end with a few dozen rows, so
trip rows move only for the copy check (by ``TripID``) and the join to
their person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions.columns import bin_sql
from diaryfuse.plans.cohort import SurveyCohort, filter_diary_adults, filter_regions, filter_survey_years
from diaryfuse.plans.persons import attach_region

# Together 38 digits, so their product is exact.
EXACT_WEIGHT = "DECIMAL(21,9)"
EXACT_FACTOR = "DECIMAL(16,9)"
RATE_COLUMNS = ["HHoldGOR_B02ID", "MainMode_B03ID", "trips", "weighted_trips", "weighted_miles", "people",
                "weighted_people", "trips_per_person_week", "miles_per_person_week"]


def one_row_per_trip(trips: DataFrame) -> DataFrame:
    """One row per ``TripID``: of several copies, the least by the other columns in their order.

    The minimum is an aggregate combined map-side, so a trip delivered many
    times never gathers its copies in one task.
    """
    others = [c for c in trips.columns if c != "TripID"]
    return trips.groupBy("TripID").agg(F.min(F.struct(*others)).alias("_t")).selectExpr("TripID", "_t.*")


def weighted_people_by_region(people: DataFrame) -> DataFrame:
    """Per region: diarists and the sum of their person weights."""
    return people.groupBy("HHoldGOR_B02ID").agg(
        F.expr("count(1) AS people"),
        F.expr(f"sum(CAST(W2 AS {EXACT_WEIGHT})) AS _weighted_people"))


def diarist_people(cohort: SurveyCohort, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """England's adult diarists with their person weight and their own household's region."""
    individuals = filter_survey_years(cohort.tables.individuals, config.start_year)
    people = filter_diary_adults(individuals, config).selectExpr("IndividualID", "HouseholdID", "W2")
    return filter_regions(attach_region(people, cohort.households), config.region_below)


TRIP_COLUMNS = ["TripID", "IndividualID", "MainMode_B03ID", "W5", "JJXSC", "JD", "TripDisIncSW"]


def diarist_trips(cohort: SurveyCohort, people: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each trip of ``people`` once, with the person's region (and any ``extra`` trip columns)."""
    cols = TRIP_COLUMNS + [c for c in (extra or []) if c not in TRIP_COLUMNS]
    trips = one_row_per_trip(cohort.trips.selectExpr(*cols))
    return trips.join(people.selectExpr("IndividualID", "HHoldGOR_B02ID"), "IndividualID", "inner")


def trip_rates(cohort: SurveyCohort, by: str, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted trips and miles per person per week by region and the trip column ``by``.

    For England's adult diarists; the region is that of the person's own
    household. A value a region's people never had has no row; an unknown
    value is its own row.
    """
    people = diarist_people(cohort, config)
    trip_counts = (diarist_trips(cohort, people, [by])
                   .groupBy("HHoldGOR_B02ID", by)
                   .agg(F.expr("count(1) AS trips"),
                        F.expr(f"sum(CAST(W5 AS {EXACT_WEIGHT}) * CAST(JJXSC AS {EXACT_FACTOR})) AS _weighted_trips"),
                        F.expr(f"sum(CAST(W5 AS {EXACT_WEIGHT}) * CAST(JD AS {EXACT_FACTOR})) AS _weighted_miles")))
    return trip_counts.join(weighted_people_by_region(people), "HHoldGOR_B02ID", "inner").selectExpr(
        "HHoldGOR_B02ID", by, "trips",
        "CAST(_weighted_trips AS DOUBLE) AS weighted_trips", "CAST(_weighted_miles AS DOUBLE) AS weighted_miles",
        "people", "CAST(_weighted_people AS DOUBLE) AS weighted_people",
        "CAST(_weighted_trips AS DOUBLE) / nullif(CAST(_weighted_people AS DOUBLE), 0D) AS trips_per_person_week",
        "CAST(_weighted_miles AS DOUBLE) / nullif(CAST(_weighted_people AS DOUBLE), 0D) AS miles_per_person_week")


def trip_rates_by_mode(cohort: SurveyCohort, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted trips and miles per person per week by region and main mode."""
    return trip_rates(cohort, "MainMode_B03ID", config)


def trip_rates_by_purpose(cohort: SurveyCohort, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted trips and miles per person per week by region and trip purpose."""
    return trip_rates(cohort, "TripPurpose_B01ID", config)


def mode_share_by_distance(cohort: SurveyCohort, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each main mode among the weighted trips of each trip-length band, England's adult diarists.

    ``distance_band`` bins ``TripDisIncSW`` (miles, short walks included) by
    ``config.trip_distance_bins``; a trip of unknown length has a NULL band
    and an unknown mode its own row. ``mode_share`` is the mode's weighted
    trips over the band's. The per-band totals come from the (band, mode)
    aggregate itself, a table of a few dozen rows, so trips are grouped once.
    """
    band = bin_sql("TripDisIncSW", config.trip_distance_bins)
    by_mode = (diarist_trips(cohort, diarist_people(cohort, config))
               .selectExpr(f"{band} AS distance_band", "MainMode_B03ID",
                           f"CAST(W5 AS {EXACT_WEIGHT}) * CAST(JJXSC AS {EXACT_FACTOR}) AS _w")
               .groupBy("distance_band", "MainMode_B03ID")
               .agg(F.expr("count(1) AS trips"), F.expr("sum(_w) AS _weighted_trips")))
    totals = by_mode.groupBy("distance_band").agg(F.expr("sum(_weighted_trips) AS _band_trips"))
    totals = totals.withColumnRenamed("distance_band", "_band")
    return (by_mode.join(totals, by_mode["distance_band"].eqNullSafe(totals["_band"]), "inner")
            .selectExpr("distance_band", "MainMode_B03ID", "trips", "CAST(_weighted_trips AS DOUBLE) AS weighted_trips",
                        "CAST(_weighted_trips AS DOUBLE) / nullif(CAST(_band_trips AS DOUBLE), 0D) AS mode_share"))
