"""The diary cohort: survey years from the start year, adults who kept a diary.

Filters are plain ``where`` clauses over the scans, so Catalyst pushes them
into the Parquet readers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.sources.stage_extract import StageExtract, read_stage_extract
from diaryfuse.sources.tables import SurveyTables

COHORT_COLUMNS = [
    "IndividualID", "HouseholdID", "SurveyYear", "W1", "Age_B01ID", "Sex_B01ID", "CarAccess_B01ID",
    "BicycleFreq_B01ID", "WalkFreq_B01ID", "Cycle12_B01ID", "NSSec_B03ID", "IndIncome2002_B02ID",
    "EthGroupTS_B02ID",
]


def filter_survey_years(df: DataFrame, start: int = DEFAULT_CONFIG.start_year) -> DataFrame:
    """Rows from survey year ``start`` on; no upper bound; an unknown year drops the row."""
    return df.where(f"SurveyYear >= {int(start)}")


def filter_diary_adults(individuals: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """People in the adult age bands (18 to 84) who kept a travel diary."""
    lo, hi = config.adult_bands
    return individuals.where(f"Age_B01ID BETWEEN {int(lo)} AND {int(hi)} AND W1 = {int(config.diary_flag)}")


def filter_regions(df: DataFrame, below: int = DEFAULT_CONFIG.region_below) -> DataFrame:
    """Rows whose region code is below ``below``: English regions (negative codes pass, NULL fails)."""
    return df.where(f"HHoldGOR_B02ID < {int(below)}")


class SurveyCohort:
    """The people every later job starts from, and the survey tables cut to the same years.

    Parts are built when first used.
    """

    def __init__(self, tables: SurveyTables, config: SurveyConfig = DEFAULT_CONFIG):
        self.tables, self.config = tables, config

    @cached_property
    def people(self) -> DataFrame:
        people = filter_diary_adults(filter_survey_years(self.tables.individuals, self.config.start_year), self.config)
        return people.selectExpr(*COHORT_COLUMNS)

    @cached_property
    def households(self) -> DataFrame:
        return filter_survey_years(self.tables.households, self.config.start_year)

    @cached_property
    def diary_days(self) -> DataFrame:
        return filter_survey_years(self.tables.diary_days, self.config.start_year)

    @cached_property
    def trips(self) -> DataFrame:
        return filter_survey_years(self.tables.trips, self.config.start_year)

    @cached_property
    def _extract(self) -> StageExtract:
        return read_stage_extract(self.tables.stages)

    @property
    def stages(self) -> DataFrame:
        """Typed stages from the start year, repeated rows dropped."""
        return filter_survey_years(self._extract.stages, self.config.start_year)

    @property
    def stage_quarantine(self) -> DataFrame:
        """Stage rows with unreadable distance or time."""
        return self._extract.quarantine


def load_survey_cohort(tables: SurveyTables, config: SurveyConfig = DEFAULT_CONFIG) -> SurveyCohort:
    return SurveyCohort(tables, config)
