"""Jobs agree with their reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from diaryfuse import jobs
from diaryfuse.plans import audits_sql, cohort_sql, donors_sql, fusion_sql, persons_sql, rates_sql, stages_sql, trips_sql
from diaryfuse.sources import sinks_sql
from helpers import duck, rows_of_pandas, rows_of_spark

CASES = {
    "load_survey_cohort": cohort_sql.COHORT_PEOPLE_SQL,
    "filter_survey_years": cohort_sql.DIARY_DAYS_FROM_2004_SQL,
    "filter_diary_adults": cohort_sql.DIARY_ADULTS_SQL,
    "filter_regions": cohort_sql.ENGLISH_HOUSEHOLDS_SQL,
    "read_stage_extract": stages_sql.STAGE_EXTRACT_SQL,
    "join_trip_stages": stages_sql.TRIP_STAGES_SQL,
    "select_utility_walk_stages": stages_sql.UTILITY_WALK_STAGES_SQL,
    "select_cycle_stages": stages_sql.CYCLE_STAGES_SQL,
    "walk_totals_per_trip": stages_sql.WALK_TOTALS_SQL,
    "stage_totals_per_trip": stages_sql.STAGE_TOTALS_SQL,
    "attach_stage_totals": stages_sql.FILLED_STAGE_TOTALS_SQL,
    "quarantine_orphan_stages": stages_sql.ORPHAN_STAGE_COUNTS_SQL,
    "check_survey_links": audits_sql.SURVEY_LINKS_SQL,
    "check_trip_stage_counts": stages_sql.TRIP_STAGE_COUNT_MISMATCHES_SQL,
    "join_trip_context": trips_sql.TRIP_CONTEXT_SQL,
    "flag_cyclists": trips_sql.CYCLIST_FLAGS_SQL,
    "renumber_trips": trips_sql.RENUMBERED_TRIPS_SQL,
    "replicate_short_walks": trips_sql.REPLICATED_SHORT_WALKS_SQL,
    "label_age_sex": trips_sql.AGE_SEX_LABELS_SQL,
    "build_trip_baseline": trips_sql.TRIP_BASELINE_SQL,
    "build_person_activity": persons_sql.PERSON_ACTIVITY_SQL,
    "list_persons_without_trips": persons_sql.PERSONS_WITHOUT_TRIPS_SQL,
    "activity_by_age_sex": persons_sql.ACTIVITY_BY_AGE_SEX_SQL,
    "join_person_trips": persons_sql.PERSON_TRIPS_SQL,
    "override_non_cyclists": persons_sql.NON_CYCLIST_OVERRIDES_SQL,
    "harmonise_donors": donors_sql.HARMONISED_DONORS_SQL,
    "recode_region": donors_sql.REGION_CODES_SQL,
    "band_age": donors_sql.AGE_BANDS_SQL,
    "bin_donor_walking": donors_sql.DONOR_WALK_BINS_SQL,
    "match_candidates": fusion_sql.TIER_ONE_PAIRS_SQL,
    "match_fallback_candidates": fusion_sql.FALLBACK_PAIRS_SQL,
    "unmatched_recipients": fusion_sql.UNMATCHED_AFTER_TIER_ONE_SQL,
    "report_match_coverage": fusion_sql.MATCH_COVERAGE_SQL,
    "fusion_cell_sizes": fusion_sql.FUSION_CELL_SIZES_SQL,
    "project_donated_values": fusion_sql.DONATED_VALUES_OF_PAIRS_SQL,
    "trip_rates_by_mode": rates_sql.TRIP_RATES_BY_MODE_SQL,
    "mode_share_by_distance": rates_sql.MODE_SHARE_BY_DISTANCE_SQL,
    "trip_rates_by_purpose": rates_sql.TRIP_RATES_BY_PURPOSE_SQL,
    "read_donor_table": donors_sql.DONOR_TABLE_SQL,
    "ingest_stage_stream": stages_sql.STAGE_EXTRACT_SQL,
    "stream_stage_totals": stages_sql.STAGE_TOTALS_SQL,
    "project_trip_columns": trips_sql.TRIP_COLUMNS_SQL,
    "select_short_walks": trips_sql.SHORT_WALKS_SQL,
    "select_walk_stages": stages_sql.WALK_STAGES_SQL,
    "drop_incomplete_donors": donors_sql.COMPLETE_DONORS_SQL,
    "filter_donor_ages": donors_sql.DONOR_AGES_SQL,
    "add_scenario_columns": trips_sql.SCENARIO_COLUMNS_SQL,
    "fill_missing_stage_totals": stages_sql.FILLED_STAGE_TOTALS_SQL,
    "attach_region": persons_sql.PEOPLE_REGIONS_SQL,
    "utility_walk_totals_per_trip": stages_sql.UTILITY_WALK_TOTALS_SQL,
    "cycle_totals_per_trip": stages_sql.CYCLE_TOTALS_SQL,
    "activity_totals_per_person": persons_sql.PERSON_TOTALS_SQL,
    "order_trips": trips_sql.ORDERED_TRIPS_SQL,
    "order_stages": stages_sql.ORDERED_WALK_STAGES_SQL,
    "flag_cycled": trips_sql.CYCLED_FLAGS_SQL,
    "label_age_group": trips_sql.AGE_GROUP_LABELS_SQL,
    "label_sex": trips_sql.SEX_LABELS_SQL,
    "recode_sex": donors_sql.SEX_CODES_SQL,
    "recode_ethnicity": donors_sql.ETHNICITY_CODES_SQL,
    "flag_donor_cycling": donors_sql.DONOR_CYCLING_FLAGS_SQL,
    "recode_cycling_frequency": persons_sql.CYCLING_FREQUENCY_FLAGS_SQL,
    "minutes_to_hours": persons_sql.PERSON_HOURS_SQL,
    "bin_recipient_walking": persons_sql.PERSON_WALK_BINS_SQL,
    "write_output_table": sinks_sql.WRITTEN_HOUSEHOLDS_SQL,
    "count_missing_cells": audits_sql.MISSING_CELLS_SQL,
    "audit_donor_missing_cells": audits_sql.DONOR_MISSING_CELLS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    want = duck(data_dir).execute(CASES[name]).df()
    assert got.columns == list(want.columns)
    assert rows_of_spark(got) == rows_of_pandas(want)


def test_build_counts_match_reference_sql(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    got = jobs.run_survey_build(spark, data_dir, out=f"{scratch}/build")
    want = duck(data_dir).execute(fusion_sql.BUILD_TABLE_COUNTS_SQL).df()
    assert rows_of_spark(got) == rows_of_pandas(want)
