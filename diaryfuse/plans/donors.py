"""The activity survey recoded into the diary survey's categories: the fusion's donors.

All narrow: filters and CASE expressions, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions import survey
from diaryfuse.schemas import DONOR_COLUMNS, HARMONISED_DONOR_COLUMNS


def drop_incomplete_donors(respondents: DataFrame, sports: bool = False) -> DataFrame:
    """Respondents with ``id``, ``nonwhite`` and ``age`` known; other gaps stay; ``sports`` only if asked for."""
    return respondents.where("id IS NOT NULL AND nonwhite IS NOT NULL AND age IS NOT NULL").selectExpr(
        *DONOR_COLUMNS, *["sports"] * sports)


def filter_donor_ages(df: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Respondents aged 18 to 84 (strictly between the two limits)."""
    lo, hi = config.donor_age_exclusive
    return df.where(f"age > {int(lo)} AND age < {int(hi)}")


def harmonise_donors(respondents: DataFrame, config: SurveyConfig = DEFAULT_CONFIG, sports: bool = False) -> DataFrame:
    """Clean respondents recoded to age band, sex, ethnicity, region, walking bin and cycling flag."""
    df = filter_donor_ages(drop_incomplete_donors(respondents, sports), config)
    recoded = {
        "region": survey.recode_region_sql("region", config),
        "male": survey.recode_sex_sql("male", config),
        "nonwhite": survey.recode_ethnicity_sql("nonwhite", config),
        "dur_walk10_all_wk": "coalesce(dur_walk10_all_wk, 0D)",
        "ageband": survey.band_age_sql("age", config),
        "bin_dur_walk10_all_wk": survey.bin_donor_walking_sql("dur_walk10_all_wk", config),
        "bin_days_cycle_all_wk": survey.flag_donor_cycling_sql("days_cycle_all_wk", config),
    }
    return df.selectExpr(*[f"{recoded[c]} AS {c}" if c in recoded else c for c in HARMONISED_DONOR_COLUMNS],
                         *["sports"] * sports)
