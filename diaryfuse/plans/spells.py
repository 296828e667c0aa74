"""Each person's longest run of diary days without walking or cycling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.plans.stages import cycle_condition, walk_condition


def inactive_spells(person_activity: DataFrame, diary_days: DataFrame, stages: DataFrame, trips: DataFrame,
                    config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row for each person: ``days``, ``active_days`` and the longest spell of inactive days on consecutive dates.

    A day is active if a walk or cycle stage of a known trip belongs to it. Of spells that are equally long the earliest is given. Rows
    with one date are one day, and rows without a date are left out. People without days have zeros and nulls.
    """
    active = stages.where(f"{walk_condition(config)} OR {cycle_condition(config)}").join(trips.select("TripID"), "TripID", "left_semi").select(
        "DayID", F.lit(True).alias("_active")).distinct()
    days = diary_days.where("DiaryDate IS NOT NULL").select("IndividualID", "DayID", F.to_date("DiaryDate").alias("day")).join(
        person_activity.select("IndividualID"), "IndividualID", "left_semi").join(active, "DayID", "left")
    days = days.groupBy("IndividualID", "day").agg(F.expr("coalesce(bool_or(_active), FALSE) AS active"))
    # Consecutive dates of one kind are equally far from their row's number.
    spells = days.withColumn("_from", F.expr(
        "date_sub(day, CAST(row_number() OVER (PARTITION BY IndividualID, active ORDER BY day) AS INT))")).groupBy("IndividualID", "active", "_from").agg(
        F.count("*").alias("length"), F.min("day").alias("first"), F.max("day").alias("last"))
    found = spells.groupBy("IndividualID").agg(
        F.sum("length").alias("days"), F.sum(F.expr("IF(active, length, 0)")).alias("active_days"),
        F.expr("min(CASE WHEN NOT active THEN struct(-length AS shorter, first, last) END) AS spell"))
    return person_activity.select("IndividualID").join(found, "IndividualID", "left").selectExpr(
        "IndividualID", "CAST(coalesce(days, 0) AS INT) AS days", "CAST(coalesce(active_days, 0) AS INT) AS active_days",
        "CAST(coalesce(-spell.shorter, 0) AS INT) AS longest_spell", "spell.first AS spell_start", "spell.last AS spell_end")
