"""Data-quality audits of the inputs and of the cleaned donors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.functions.columns import is_missing_text_sql
from diaryfuse.operators.quality import missing_cells
from diaryfuse.plans.donors import drop_incomplete_donors
from diaryfuse.sources.tables import SurveyTables

STAGE_TEXT_COLUMNS = ("StageDistance", "StageTime")


def count_missing_cells(tables: SurveyTables) -> DataFrame:
    """Per input table and column: row count and missing cells.

    Blank, empty and ``NA`` stage distance or time text also counts as
    missing; negative survey codes do not. Each table is scanned once.
    """
    parts = []
    for name in ("households", "individuals", "diary_days", "trips", "stages", "activity_respondents"):
        df = getattr(tables, name)
        extra = {c: is_missing_text_sql(c) for c in STAGE_TEXT_COLUMNS} if name == "stages" else None
        parts.append(missing_cells(df, name, extra))
    return reduce(DataFrame.unionByName, parts)


def audit_donor_missing_cells(respondents: DataFrame) -> DataFrame:
    """Missing cells left per column after dropping incomplete respondents, plus an ``ALL`` total."""
    per_column = missing_cells(drop_incomplete_donors(respondents)).selectExpr("column_name", "missing")
    total = per_column.agg(F.expr("CAST(sum(missing) AS BIGINT) AS missing")).selectExpr(
        "'ALL' AS column_name", "missing")
    return per_column.unionByName(total)


def approx_walk_hours_quantiles(person_activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: people, and approximate median and 90th percentile of weekly walking hours.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side; rank error is at most 1 / ``accuracy`` of the group.
    """
    return (person_activity.groupBy("HHoldGOR_B02ID")
            .agg(F.expr("count(1) AS people"),
                 F.expr(f"percentile_approx(WalkTime_h, array(0.5, 0.9), {int(accuracy)}) AS _q"))
            .selectExpr("HHoldGOR_B02ID", "people", "_q[0] AS p50", "_q[1] AS p90"))


SURVEY_LINKS = (
    ("individuals", "households", "HouseholdID"), ("diary_days", "individuals", "IndividualID"),
    ("trips", "diary_days", "DayID"), ("trips", "individuals", "IndividualID"), ("trips", "households", "HouseholdID"),
    ("stages", "trips", "TripID"),
)


def check_survey_links(tables: SurveyTables) -> DataFrame:
    """Per link between the diary tables: child rows, null keys, and rows and distinct keys without a parent.

    Child rows are counted per key before they meet the parents, so a key with very many rows moves as one.
    """
    checks = []
    for child, parent, key in SURVEY_LINKS:
        counted = getattr(tables, child).groupBy(key).agg(F.expr("count(1) AS _rows"))
        parents = getattr(tables, parent).selectExpr(f"{key} AS _parent").distinct()
        orphan = f"{key} IS NOT NULL AND _parent IS NULL"
        checks.append(counted.join(parents, F.col(key) == F.col("_parent"), "left").agg(
            F.expr("coalesce(sum(_rows), 0) AS row_count"),
            F.expr(f"coalesce(sum(CASE WHEN {key} IS NULL THEN _rows END), 0) AS null_keys"),
            F.expr(f"coalesce(sum(CASE WHEN {orphan} THEN _rows END), 0) AS orphan_rows"),
            F.expr(f"count_if({orphan}) AS missing_parents")).selectExpr(
            f"'{child}' AS child_table", f"'{parent}' AS parent_table", f"'{key}' AS key_column", "*"))
    return reduce(DataFrame.unionByName, checks)
