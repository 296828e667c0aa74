"""The end-to-end survey build: four output tables from the raw survey tables.

Each output is written, replacing an earlier one, then read back, and later steps start from
the files: the baseline feeds three consumers without being recomputed, and the
lineage of each step is cut. Every step is deterministic (the hot deck is
seeded by a hash), so a build stopped part way and started again with the same
arguments and input produces the same tables. The match coverage is written beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.plans.cohort import load_survey_cohort
from diaryfuse.plans.donors import harmonise_donors
from diaryfuse.plans.fusion import fuse_surveys
from diaryfuse.plans.persons import build_person_activity, persons_without_trips
from diaryfuse.plans.trips import build_trip_baseline
from diaryfuse.sources.release import ReleaseTables
from diaryfuse.sources.sinks import read_table_at, write_and_read_back
from diaryfuse.sources.tables import SurveyTables, read_survey_tables

OUTPUT_TABLES = ("trip_baseline", "person_activity", "persons_without_trips", "fused_persons")


def run_survey_build(spark: SparkSession, data_dir: str, out: str, seed: int | None = None,
                     config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the four outputs and ``match_coverage`` below ``out``; return ``(table_name, row_count)`` of the four."""
    return build_from_tables(spark, read_survey_tables(spark, data_dir), out, seed, config)


def build_from_tables(spark: SparkSession, tables: SurveyTables | ReleaseTables, out: str, seed: int | None = None,
                      config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same build from tables that are already read."""
    seed = config.seed if seed is None else seed
    cohort = load_survey_cohort(tables, config)

    def saved(df: DataFrame, name: str) -> DataFrame:
        return write_and_read_back(spark, df, f"{out}/{name}")

    baseline = saved(build_trip_baseline(cohort, config), "trip_baseline")
    activity = saved(build_person_activity(cohort, baseline, config).table, "person_activity")
    saved(persons_without_trips(activity, baseline), "persons_without_trips")
    fusion = fuse_surveys(activity, harmonise_donors(tables.activity_respondents, config), seed, config)
    saved(fusion.fused, "fused_persons")
    saved(fusion.coverage, "match_coverage")

    counts = None
    for name in OUTPUT_TABLES:
        c = read_table_at(spark, f"{out}/{name}").agg(F.expr("count(1) AS row_count")).selectExpr(
            f"'{name}' AS table_name", "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
