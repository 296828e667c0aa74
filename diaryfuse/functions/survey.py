"""Survey-specific column functions: presets of the generic helpers over the codebook.

Each takes column names (or SQL expressions) and returns a Column; the
``*_sql`` forms return SQL text for composing larger projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions.columns import (
    bin_sql, concat_labels_sql, divide_round_half_even_sql, flag_sql, literal, override_sql, recode_groups_sql,
    recode_sql, ref,
)


def flag_cycled_sql(main_mode: str = "MainMode_B03ID", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return flag_sql(f"{ref(main_mode)} = {literal(config.cycle_mode)}")


def label_age_group_sql(band: str = "Age_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    b, cut = ref(band), literal(config.sixty_plus_band)
    return (f"CASE WHEN {b} < {cut} THEN {literal(config.young_label)} "
            f"WHEN {b} >= {cut} THEN {literal(config.old_label)} END")


def label_sex_sql(code: str = "Sex_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return recode_sql(code, config.sex_labels)


def label_age_sex_sql(band: str = "Age_B01ID", sex: str = "Sex_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return concat_labels_sql(label_age_group_sql(band, config), label_sex_sql(sex, config),
                             missing=config.missing_label)


def recode_region_sql(name: str = "region", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return recode_sql(f"CAST({ref(name)} AS STRING)", config.region_codes)


def recode_sex_sql(male: str = "male", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return recode_sql(male, config.male_codes)


def recode_ethnicity_sql(nonwhite: str = "nonwhite", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return recode_sql(nonwhite, config.nonwhite_codes)


def band_age_sql(age: str = "age", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return bin_sql(age, config.age_bands)


def bin_donor_walking_sql(hours: str = "dur_walk10_all_wk", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return bin_sql(f"coalesce({ref(hours)}, 0D)", config.donor_walk_bins)


def flag_donor_cycling_sql(days: str = "days_cycle_all_wk", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return flag_sql(f"{ref(days)} > {literal(float(config.donor_cycling_days_above))}")


def recode_cycling_frequency_sql(code: str = "BicycleFreq_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return recode_groups_sql(code, [(config.regular_cyclist_codes, 1), (config.other_cycling_codes, 0)])


def override_non_cyclists_sql(cycling_flag: str, cycle12: str = "Cycle12_B01ID",
                              config: SurveyConfig = DEFAULT_CONFIG) -> str:
    codes = ", ".join(literal(c) for c in config.no_cycling_last_year_codes)
    return override_sql(cycling_flag, f"{ref(cycle12)} IN ({codes})", 0)


def minutes_to_hours_sql(minutes: str) -> str:
    return divide_round_half_even_sql(minutes, 60, 1)


def bin_recipient_walking_sql(hours: str = "utilWalkTime_h", config: SurveyConfig = DEFAULT_CONFIG) -> str:
    return bin_sql(hours, config.recipient_walk_bins)


def flag_cycled(main_mode: str = "MainMode_B03ID", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """1 for a trip whose main mode is bicycle, else 0 (also for an unknown mode)."""
    return F.expr(flag_cycled_sql(main_mode, config))


def label_age_group(band: str = "Age_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """'16.59' below the sixty-plus band, '60plus' from it, NULL for an unknown band."""
    return F.expr(label_age_group_sql(band, config))


def label_sex(code: str = "Sex_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """'Male' / 'Female' for codes 1 / 2, NULL otherwise."""
    return F.expr(label_sex_sql(code, config))


def label_age_sex(band: str = "Age_B01ID", sex: str = "Sex_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Age label directly followed by sex label; a missing label is written 'NA'."""
    return F.expr(label_age_sex_sql(band, sex, config))


def recode_region(name: str = "region", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Exact region name -> code 1..9; any other text, or NULL, gives NULL."""
    return F.expr(recode_region_sql(name, config))


def recode_sex(male: str = "male", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Respondent's male flag 1 / 0 -> diary sex code 1 / 2."""
    return F.expr(recode_sex_sql(male, config))


def recode_ethnicity(nonwhite: str = "nonwhite", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Respondent's non-white flag 0 / 1 -> diary ethnicity code 1 / 2, in one step."""
    return F.expr(recode_ethnicity_sql(nonwhite, config))


def band_age(age: str = "age", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Age in years -> diary age band 8..21 (bands include their lower edge)."""
    return F.expr(band_age_sql(age, config))


def bin_donor_walking(hours: str = "dur_walk10_all_wk", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Weekly walking hours -> class 1..4 after a missing value becomes 0."""
    return F.expr(bin_donor_walking_sql(hours, config))


def flag_donor_cycling(days: str = "days_cycle_all_wk", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """1 for cycling on more than 0.75 days a week, else 0 (also when unknown)."""
    return F.expr(flag_donor_cycling_sql(days, config))


def recode_cycling_frequency(code: str = "BicycleFreq_B01ID", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Stated cycling frequency -> 1 for a regular cyclist, 0 for the other listed codes, else NULL."""
    return F.expr(recode_cycling_frequency_sql(code, config))


def override_non_cyclists(code: str = "BicycleFreq_B01ID", cycle12: str = "Cycle12_B01ID",
                          config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """The regular-cyclist flag of ``code``, forced to 0 for people who did not cycle in the last year."""
    return F.expr(override_non_cyclists_sql(recode_cycling_frequency_sql(code, config), cycle12, config))


def minutes_to_hours(minutes: str) -> Column:
    """Minutes -> hours with one decimal, an exact half going to the even digit."""
    return F.expr(minutes_to_hours_sql(minutes))


def bin_recipient_walking(hours: str = "utilWalkTime_h", config: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Rounded weekly utility-walking hours -> class 1..4 (classes include their upper edge)."""
    return F.expr(bin_recipient_walking_sql(hours, config))
