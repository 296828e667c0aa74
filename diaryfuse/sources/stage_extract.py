"""The stage extract: typing its free-text columns, dropping repeated rows, quarantine.

Stage distance (miles) and time (minutes) arrive as text typed by hand, with
stray spaces, ``NA``, empty and blank values. Some rows are delivered twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from diaryfuse.functions.columns import parse_text_number_sql, ref
from diaryfuse.schemas import STAGES, STAGES_RAW

RAW_COLUMNS = [f.name for f in STAGES_RAW.fields]
TYPED_STAGE_SCHEMA = STAGES


def parsed_stage_sql() -> tuple[list[str], str]:
    """SQL of the typed stage columns (in extract order) and of the 'unreadable value' test."""
    distance, bad_distance = parse_text_number_sql("StageDistance", "double")
    minutes, bad_time = parse_text_number_sql("StageTime", "int")
    typed = {"StageDistance": distance, "StageTime": minutes}
    cols = [f"{typed[n]} AS {n}" if n in typed else ref(n) for n in RAW_COLUMNS]
    return cols, f"({bad_distance} OR {bad_time})"


def distinct_stage_rows(raw: DataFrame, cluster_by_trip: bool = True) -> DataFrame:
    """One row per distinct delivered row (equal in every column).

    With ``cluster_by_trip`` the rows are hash-partitioned by ``TripID`` before
    the duplicate check: copies share their trip, so the check needs no further
    shuffle and later per-trip work (totals, joins on ``TripID``) reuses the
    same partitioning.
    """
    raw = raw.selectExpr(*RAW_COLUMNS)
    if cluster_by_trip:
        raw = raw.repartition("TripID")
    return raw.distinct()


def type_stages(raw: DataFrame) -> DataFrame:
    """Type distance and time; keeps every row and column."""
    cols, _ = parsed_stage_sql()
    return raw.selectExpr(*cols)


@dataclass(frozen=True)
class StageExtract:
    """Typed, de-duplicated stages and the rows set aside for unreadable values."""

    stages: DataFrame
    quarantine: DataFrame


def read_stage_extract(raw: DataFrame, cluster_by_trip: bool = True, dedupe: bool = True) -> StageExtract:
    """Type the extract and drop repeated rows.

    ``stages`` has one row per distinct input row, with ``StageDistance`` a
    double and ``StageTime`` an int; unreadable text becomes NULL there and
    the whole raw row also goes to ``quarantine`` (with ``reason``). Pass
    ``dedupe=False`` for rows already made distinct.
    """
    distinct = distinct_stage_rows(raw, cluster_by_trip) if dedupe else raw.selectExpr(*RAW_COLUMNS)
    cols, unreadable = parsed_stage_sql()
    _, bad_distance = parse_text_number_sql("StageDistance", "double")
    _, bad_time = parse_text_number_sql("StageTime", "int")
    reason = (f"concat_ws(',', CASE WHEN {bad_distance} THEN 'StageDistance' END, "
              f"CASE WHEN {bad_time} THEN 'StageTime' END) AS reason")
    quarantine = distinct.where(unreadable).selectExpr(*RAW_COLUMNS, reason)
    return StageExtract(stages=distinct.selectExpr(*cols), quarantine=quarantine)
