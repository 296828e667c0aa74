"""Each adult's weekly walking, utility walking and cycling: the fusion's recipients.

Trip totals are summed per person first (an aggregate that combines
map-side) and only then joined to the people, one row each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions import survey
from diaryfuse.plans.cohort import SurveyCohort, filter_regions
from diaryfuse.schemas import PERSON_ACTIVITY_COLUMNS, PERSON_COLUMNS

PERSON_TOTALS = [("WalkTime", "SumWStageTime"), ("utilWalkTime", "SumutilWStageTime"),
                 ("CycleTime", "SumCStageTime")]


def attach_region(people: DataFrame, households: DataFrame) -> DataFrame:
    """People with the region of their own household; people without one drop out."""
    return people.join(households.selectExpr("HouseholdID", "HHoldGOR_B02ID"), "HouseholdID", "inner")


def recode_cycling(people: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overwrite ``BicycleFreq_B01ID`` with the regular-cyclist flag, 0 for non-cyclists of the last year."""
    return people.withColumn("BicycleFreq_B01ID",
                             survey.override_non_cyclists("BicycleFreq_B01ID", "Cycle12_B01ID", config))


def activity_totals_per_person(baseline: DataFrame) -> DataFrame:
    """Minutes per person over all baseline rows (each short walk counts seven times)."""
    return baseline.groupBy("IndividualID").agg(*[F.expr(f"sum({src}) AS {name}") for name, src in PERSON_TOTALS])


def activity_totals_from_trips(trips: DataFrame, copies_sql: str) -> DataFrame:
    """The same per-person minutes from trips counted once, each weighted by its number of copies.

    Equal to :func:`activity_totals_per_person` over the baseline (the sums are
    of whole minutes), without replicating or numbering the trips.
    """
    return trips.groupBy("IndividualID").agg(
        *[F.expr(f"sum({src} * ({copies_sql})) AS {name}") for name, src in PERSON_TOTALS])


def join_person_trips(people: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each person with each baseline row; a person without rows gets one row of NULLs."""
    rows = baseline.selectExpr("IndividualID", "TripID", "SumWStageTime", "SumutilWStageTime", "SumCStageTime")
    return people.selectExpr("IndividualID").join(rows, "IndividualID", "left")


def add_hours_and_bin(df: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    hours = {f"{name}_h": survey.minutes_to_hours_sql(name) for name, _ in PERSON_TOTALS}
    return df.selectExpr("*", *[f"{sql} AS {name}" for name, sql in hours.items()],
                         f"{survey.bin_recipient_walking_sql(survey.minutes_to_hours_sql('utilWalkTime'), config)}"
                         " AS bin_WalkTime_h")


@dataclass(frozen=True)
class PersonActivity:
    """The person activity table and, from the same plan, the people without trips."""

    table: DataFrame
    without_trips: DataFrame


def build_person_activity(cohort: SurveyCohort, baseline: DataFrame | None = None,
                          config: SurveyConfig = DEFAULT_CONFIG) -> PersonActivity:
    """One row per cohort person living in England, with totals, hours and walking bin.

    Minutes are summed over ``baseline`` when given (for instance the written
    table); otherwise straight from the cohort's trips, each weighted by its
    number of baseline copies, which gives the same totals without building
    the baseline.
    """
    people = cohort.people.selectExpr(*PERSON_COLUMNS)
    people = attach_region(people, filter_regions(cohort.households, config.region_below))
    people = recode_cycling(people, config)
    if baseline is not None:
        totals = activity_totals_per_person(baseline)
    else:
        from diaryfuse.plans.trips import copies_per_trip_sql, england_trips_with_totals
        totals = activity_totals_from_trips(england_trips_with_totals(cohort, config), copies_per_trip_sql(config))
    totals = totals.withColumn("_has_trips", F.expr("TRUE"))
    joined = people.join(totals, "IndividualID", "left")
    joined = joined.selectExpr(*[c for c in joined.columns if c not in dict(PERSON_TOTALS)],
                               *[f"CAST(coalesce({name}, 0) AS BIGINT) AS {name}" for name, _ in PERSON_TOTALS])
    joined = add_hours_and_bin(joined, config)
    return PersonActivity(
        table=joined.selectExpr(*PERSON_ACTIVITY_COLUMNS),
        without_trips=joined.where("_has_trips IS NULL").selectExpr(*PERSON_ACTIVITY_COLUMNS),
    )


def persons_without_trips(person_activity: DataFrame, baseline: DataFrame) -> DataFrame:
    """People of the activity table with no baseline row (anti join on the distinct ids)."""
    ids = baseline.selectExpr("IndividualID").distinct()
    return person_activity.join(ids, "IndividualID", "left_anti")


def activity_by_age_sex(person_activity: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region and age-sex group of the person activity table: weekly activity of the average person.

    ``agesex`` is the baseline's age-group and sex label. Means are taken
    from the whole-minute totals (each person counts once) and given in
    hours; ``regular_cyclists`` counts the regular-cyclist flag, and the
    share is over people whose flag is known (null if there are none); ``inactive`` counts people
    with no walking and no cycling minutes. One aggregate, combined
    map-side, whose output is bounded by regions times labels.
    """
    label = survey.label_age_sex_sql("Age_B01ID", "Sex_B01ID", config)
    means = [F.expr(f"CAST(sum({c}) AS DOUBLE) / CAST(count(1) * 60 AS DOUBLE) AS mean_{name}")
             for c, name in (("WalkTime", "walk_h"), ("utilWalkTime", "util_walk_h"), ("CycleTime", "cycle_h"))]
    return (person_activity.selectExpr("HHoldGOR_B02ID", f"{label} AS agesex", "WalkTime", "utilWalkTime",
                                       "CycleTime", "BicycleFreq_B01ID")
            .groupBy("HHoldGOR_B02ID", "agesex")
            .agg(F.expr("count(1) AS people"), *means,
                 F.expr("count_if(BicycleFreq_B01ID = 1) AS regular_cyclists"),
                 F.expr("CAST(count_if(BicycleFreq_B01ID = 1) AS DOUBLE) / "
                        "nullif(CAST(count(BicycleFreq_B01ID) AS DOUBLE), 0D) AS regular_cyclist_share"),
                 F.expr("count_if(WalkTime = 0 AND CycleTime = 0) AS inactive")))


def active_travel_trend(person_activity: DataFrame, individuals: DataFrame, households: DataFrame) -> DataFrame:
    """Weighted weekly walking and cycling hours per adult by survey year, with standard errors.

    The sample is drawn in clusters (``PSUID``), whose people resemble each other, so the errors
    come from the clusters' weighted deviations from the year's mean; a year with one
    cluster has none. People without a positive weight are left out. People are summed to
    clusters map-side, so one very large cluster is no burden.
    """
    people = (person_activity.select("IndividualID", "HouseholdID", "WalkTime", "CycleTime")
              .join(individuals.select("IndividualID", "SurveyYear", "W2"), "IndividualID")
              .join(households.select("HouseholdID", "PSUID"), "HouseholdID")
              .where("W2 > 0 AND NOT isnan(W2)"))
    clusters = people.groupBy("SurveyYear", "PSUID").agg(
        F.expr("count(1) AS people"), F.expr("sum(W2) AS weight"),
        F.expr("sum(W2 * WalkTime / 60) AS walk"), F.expr("sum(W2 * CycleTime / 60) AS cycle"))
    # A year has at most as many rows here as the sample has clusters.
    year = "OVER (PARTITION BY SurveyYear)"
    deviations = clusters.selectExpr(
        "*", *[f"{v} - weight * (sum({v}) {year} / sum(weight) {year}) AS {v}_z" for v in ("walk", "cycle")])
    error = "sqrt(count(1) / nullif(count(1) - 1, 0) * sum({0}_z * {0}_z)) / sum(weight) AS {0}_se"
    return deviations.groupBy("SurveyYear").agg(
        F.expr("sum(people) AS people"), F.expr("count(1) AS clusters"),
        *[F.expr(e) for v in ("walk", "cycle") for e in (f"sum({v}) / sum(weight) AS {v}_h", error.format(v))])
