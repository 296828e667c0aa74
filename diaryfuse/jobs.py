"""Runnable jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
tables put them in a fresh folder below the session's ``spark.checkpoint.dir``
and return what they read back, so the result stays valid after later runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from diaryfuse.config import DEFAULT_CONFIG
from diaryfuse.functions import survey
from diaryfuse.plans import (
    active_enough, audits, bootstrap, calibration, cohort as cohort_plan, cycling_choice, day_patterns,
    donors as donor_plan, fusion, holdout, joint_trips, nearest, persons, rates, scenario, spells, stages, trips,
)
from diaryfuse.plans.build import build_from_tables, run_survey_build as _run_build
from diaryfuse.schemas import DONOR_VALUE_COLUMNS
from diaryfuse.session import new_work_dir
from diaryfuse.sources.donors import read_donor_table as _read_donor_table
from diaryfuse.sources.release import read_release
from diaryfuse.sources.sinks import read_table_at, write_and_read_back, write_table
from diaryfuse.sources.stage_extract import distinct_stage_rows
from diaryfuse.sources.stage_extract import read_stage_extract as _read_stage_extract
from diaryfuse.sources.tables import read_survey_tables, read_table, table_path
from diaryfuse.streaming import stage_stream

CONFIG = DEFAULT_CONFIG


def _tables(spark: SparkSession, data_dir: str):
    return read_survey_tables(spark, data_dir)


def _cohort(spark: SparkSession, data_dir: str):
    return cohort_plan.load_survey_cohort(_tables(spark, data_dir), CONFIG)


def _trip_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    return stages.join_trip_stages(c.stages, read_table(spark, data_dir, "trips"))


def _baseline(spark: SparkSession, data_dir: str):
    c = _cohort(spark, data_dir)
    return c, trips.build_trip_baseline(c, CONFIG)


def _activity(spark: SparkSession, data_dir: str):
    """Person activity straight from the trips (the trip numbering is not needed for it)."""
    return persons.build_person_activity(_cohort(spark, data_dir), None, CONFIG)


def _written_activity(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Person activity written once, so every branch of a fusion plan reads the same rows."""
    return write_and_read_back(spark, _activity(spark, data_dir).table, f"{work}/person_activity")


def _donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return donor_plan.harmonise_donors(read_table(spark, data_dir, "activity_respondents"), CONFIG)


def _england_context(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    return cohort_plan.filter_regions(trips.join_trip_context(c.trips, c.people, c.households), CONFIG.region_below)


# ---- sources and sinks ------------------------------------------------------

def load_survey_cohort(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the cohort's people and the survey tables cut to its years below ``out``; return the people."""
    cohort, out = _cohort(spark, data_dir), out or new_work_dir(spark, "cohort")
    for name in ("households", "diary_days", "trips", "stages"):
        write_table(getattr(cohort, name), f"{out}/{name}")
    return write_and_read_back(spark, cohort.people, f"{out}/people")


def read_stage_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated stages; the quarantined rows are written beside the run.

    The distinct delivered rows are written once (one shuffle); the quarantine
    and the typed stages are both read from that table.
    """
    work = new_work_dir(spark, "stage_extract")
    delivered = write_and_read_back(spark, distinct_stage_rows(read_table(spark, data_dir, "stages")),
                                    f"{work}/delivered")
    extract = _read_stage_extract(delivered, dedupe=False)
    write_and_read_back(spark, extract.quarantine, f"{work}/quarantine")
    return extract.stages


def read_donor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_donor_table(spark, table_path(data_dir, "activity_respondents"))


def write_output_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the households table to ``target`` (replacing it) and read it back."""
    target = target or f"{new_work_dir(spark, 'output_table')}/households"
    return write_and_read_back(spark, read_table(spark, data_dir, "households"), target)


def ingest_stage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stage_stream")
    return stage_stream.ingest_stage_stream(spark, table_path(data_dir, "stages"), out)


def stream_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stage_totals_stream")
    return stage_stream.stream_stage_totals(spark, table_path(data_dir, "stages"),
                                            read_table(spark, data_dir, "trips"), out, CONFIG)


# ---- filters and projections -------------------------------------------------

def project_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.project_trip_columns(read_table(spark, data_dir, "trips"))


def filter_survey_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_plan.filter_survey_years(read_table(spark, data_dir, "diary_days"), CONFIG.start_year)


def filter_diary_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_plan.filter_diary_adults(read_table(spark, data_dir, "individuals"), CONFIG)


def filter_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_plan.filter_regions(read_table(spark, data_dir, "households"), CONFIG.region_below)


def select_short_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "trips")
    return t.where(f"MainMode_B03ID = {CONFIG.short_walk_mode}").selectExpr("TripID", "IndividualID")


def select_walk_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.select_walk_stages(_trip_stages(spark, data_dir), CONFIG)


def select_utility_walk_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.select_utility_walk_stages(_trip_stages(spark, data_dir), CONFIG)


def select_cycle_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.select_cycle_stages(_trip_stages(spark, data_dir), CONFIG)


def drop_incomplete_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return donor_plan.drop_incomplete_donors(read_table(spark, data_dir, "activity_respondents"))


def filter_donor_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "activity_respondents")
    return donor_plan.filter_donor_ages(r, CONFIG).selectExpr("id", "age")


def add_scenario_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.add_scenario_columns(read_table(spark, data_dir, "trips").selectExpr("TripID"))


# ---- joins -------------------------------------------------------------------

def join_trip_context(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    return trips.join_trip_context(c.trips, c.people, c.households)


def join_trip_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trip_stages(spark, data_dir)


def attach_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    out = stages.attach_stage_totals(c.trips.selectExpr("TripID", "TripPurpose_B01ID"),
                                     stages.stage_sums_by_trip(c.stages, CONFIG), CONFIG)
    return out.drop("TripPurpose_B01ID")


def fill_missing_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    totals = stages.stage_totals_per_trip(stages.join_trip_stages(c.stages, read_table(spark, data_dir, "trips")),
                                          CONFIG)
    joined = c.trips.selectExpr("TripID").join(totals, "TripID", "left")
    return stages.fill_missing_stage_totals(joined)


def attach_region(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    return persons.attach_region(c.people, c.households).selectExpr("IndividualID", "HouseholdID", "HHoldGOR_B02ID")


def join_person_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    c, baseline = _baseline(spark, data_dir)
    return persons.join_person_trips(persons.build_person_activity(c, None, CONFIG).table, baseline)


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    pairs = fusion.tier_one_candidates(activity.table, _donors(spark, data_dir), CONFIG, ["IndividualID"])
    return pairs.selectExpr(*fusion.PAIR_COLUMNS)


def unmatched_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    return fusion.unmatched_after_tier_one(activity.table, _donors(spark, data_dir), CONFIG)


def match_fallback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    pairs = fusion.fallback_candidates(activity.table, _donors(spark, data_dir), CONFIG, ["IndividualID"])
    return pairs.selectExpr(*fusion.PAIR_COLUMNS)


# ---- aggregations --------------------------------------------------------------

def walk_totals_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.walk_totals_per_trip(_trip_stages(spark, data_dir), CONFIG)


def utility_walk_totals_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.utility_walk_totals_per_trip(_trip_stages(spark, data_dir), CONFIG)


def cycle_totals_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.cycle_totals_per_trip(_trip_stages(spark, data_dir), CONFIG)


def stage_totals_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.stage_totals_per_trip(_trip_stages(spark, data_dir), CONFIG)


def activity_totals_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    return persons.activity_totals_from_trips(trips.england_trips_with_totals(c, CONFIG),
                                              trips.copies_per_trip_sql(CONFIG))


def trip_rates_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.trip_rates_by_mode(_cohort(spark, data_dir), CONFIG)


def trip_rates_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.trip_rates_by_purpose(_cohort(spark, data_dir), CONFIG)


def mode_share_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.mode_share_by_distance(_cohort(spark, data_dir), CONFIG)


def count_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.count_missing_cells(_tables(spark, data_dir))


def audit_donor_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_donor_missing_cells(read_table(spark, data_dir, "activity_respondents"))


def report_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    tiered = fusion.recipients_by_tier(activity.table, _donors(spark, data_dir), CONFIG)
    return fusion.match_coverage(tiered, CONFIG)


def fusion_cell_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    return fusion.fusion_cell_sizes(activity.table, _donors(spark, data_dir), CONFIG)


def approx_walk_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    return audits.approx_walk_hours_quantiles(activity.table)


def check_survey_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.check_survey_links(read_survey_tables(spark, data_dir))


def quarantine_orphan_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan stage rows are written to a quarantine table; returns their counts per year."""
    extract = _read_stage_extract(read_table(spark, data_dir, "stages"))
    orphans = stages.orphan_stages(extract.stages, read_table(spark, data_dir, "trips"))
    kept = write_and_read_back(spark, orphans, f"{new_work_dir(spark, 'orphan_stages')}/orphans")
    return stages.orphan_stage_counts(kept)


def check_trip_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = _read_stage_extract(read_table(spark, data_dir, "stages"))
    return stages.check_trip_stage_counts(read_table(spark, data_dir, "trips"), extract.stages)


# ---- windows, ordering, sets ---------------------------------------------------

def flag_cyclists(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.flag_cyclists(_england_context(spark, data_dir), CONFIG).selectExpr(
        "TripID", "IndividualID", "Cycled", "cyclist")


def renumber_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _england_context(spark, data_dir).selectExpr("TripID", "MainMode_B03ID")
    return trips.renumber_trips(ctx, CONFIG).selectExpr("TripID", "source_trip_id", "copy_no")


def weighted_pick_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tier-1 candidate per person in proportion to donor weight, drawn without building the pairs."""
    activity = _written_activity(spark, data_dir, new_work_dir(spark, "tier_one_pick"))
    return fusion.pick_tier_one_donor(activity, _donors(spark, data_dir), CONFIG.seed, CONFIG)


def order_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _england_context(spark, data_dir)
    return ctx.selectExpr("TripID", "IndividualID", "HHoldGOR_B02ID").orderBy("TripID", "HHoldGOR_B02ID")


def order_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    walk = stages.select_walk_stages(_trip_stages(spark, data_dir), CONFIG)
    return walk.selectExpr("StageID", "TripID", "StageDistance", "StageTime").orderBy("TripID")


def replicate_short_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "trips").selectExpr("TripID", "MainMode_B03ID")
    return trips.replicate_short_walks(t, CONFIG).selectExpr("TripID", "copy_no", "MainMode_B03ID")


def union_match_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _written_activity(spark, data_dir, new_work_dir(spark, "tier_picks"))
    # One stacked draw serves both tiers, so its output already is the union of the tiers' picks.
    return fusion.tier_picks(activity, _donors(spark, data_dir), CONFIG.seed, CONFIG)


# ---- scalar functions ------------------------------------------------------------

def flag_cycled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "trips")
    return t.selectExpr("TripID", f"{survey.flag_cycled_sql('MainMode_B03ID', CONFIG)} AS Cycled")


def label_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "individuals")
    return p.selectExpr("IndividualID", f"{survey.label_age_group_sql('Age_B01ID', CONFIG)} AS Age")


def label_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "individuals")
    return p.selectExpr("IndividualID", f"{survey.label_sex_sql('Sex_B01ID', CONFIG)} AS Sex")


def label_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "individuals")
    return p.selectExpr("IndividualID", f"{survey.label_age_sex_sql('Age_B01ID', 'Sex_B01ID', CONFIG)} AS agesex")


def recode_region(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "activity_respondents")
    return r.selectExpr("id", "region", f"{survey.recode_region_sql('region', CONFIG)} AS region_code")


def recode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "activity_respondents")
    return r.selectExpr("id", "male", f"{survey.recode_sex_sql('male', CONFIG)} AS sex_code")


def recode_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "activity_respondents")
    return r.selectExpr("id", "nonwhite", f"{survey.recode_ethnicity_sql('nonwhite', CONFIG)} AS eth_code")


def band_age(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "activity_respondents")
    return r.selectExpr("id", "age", f"{survey.band_age_sql('age', CONFIG)} AS ageband")


def bin_donor_walking(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "activity_respondents")
    return r.selectExpr("id", "dur_walk10_all_wk",
                        f"{survey.bin_donor_walking_sql('dur_walk10_all_wk', CONFIG)} AS bin_dur_walk10_all_wk")


def flag_donor_cycling(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "activity_respondents")
    return r.selectExpr("id", "days_cycle_all_wk",
                        f"{survey.flag_donor_cycling_sql('days_cycle_all_wk', CONFIG)} AS bin_days_cycle_all_wk")


def recode_cycling_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "individuals")
    return p.selectExpr("IndividualID", "BicycleFreq_B01ID AS BicycleFreq_raw",
                        f"{survey.recode_cycling_frequency_sql('BicycleFreq_B01ID', CONFIG)} AS BicycleFreq_B01ID")


def override_non_cyclists(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "individuals")
    flag = survey.override_non_cyclists_sql(survey.recode_cycling_frequency_sql("BicycleFreq_B01ID", CONFIG),
                                            "Cycle12_B01ID", CONFIG)
    return p.selectExpr("IndividualID", "Cycle12_B01ID", f"{flag} AS BicycleFreq_B01ID")


def minutes_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    return activity.table.selectExpr("IndividualID", "WalkTime_h", "utilWalkTime_h", "CycleTime_h")


def bin_recipient_walking(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    return activity.table.selectExpr("IndividualID", "utilWalkTime_h", "bin_WalkTime_h")


def project_donated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    return fusion.project_donated_values(fusion.tier_one_candidates(activity.table, _donors(spark, data_dir), CONFIG))


# ---- pipelines -------------------------------------------------------------------

def build_trip_baseline(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The trip baseline, written to ``out/trip_baseline``, replacing any earlier one, and read back."""
    _, baseline = _baseline(spark, data_dir)
    return write_and_read_back(spark, baseline, f"{out or new_work_dir(spark, 'trip_baseline')}/trip_baseline")


def build_cycling_scenario(spark: SparkSession, data_dir: str, uplift: float = 2.0) -> DataFrame:
    return scenario.build_cycling_scenario(build_trip_baseline(spark, data_dir), uplift, CONFIG.seed, CONFIG)


def cycling_choice_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The model's terms. Each trip's fitted chance is written to ``out/chances``, and how the fit went to ``out/fit``."""
    out = out or new_work_dir(spark, "cycling_choice")
    baseline = build_trip_baseline(spark, data_dir, out)
    model = cycling_choice.fit_cycling_choice(baseline, CONFIG)
    schema = "term string, coefficient double, std_error double, trips bigint"
    if model is None:
        return spark.createDataFrame([], schema)
    trips = cycling_choice.known_trips(baseline)
    write_table(trips.selectExpr("TripID", "source_trip_id", "copy_no", f"{model.chance_sql()} AS chance"), f"{out}/chances")
    write_table(spark.createDataFrame([(model.converged, model.trace)], "converged boolean, slopes array<double>"), f"{out}/fit")
    return spark.createDataFrame([(t, float(w), float(e), model.trips) for t, w, e in zip(model.terms, model.weights, model.errors)], schema)


def harmonise_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _donors(spark, data_dir)


def build_person_activity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    activity = _activity(spark, data_dir)
    return write_and_read_back(spark, activity.table, f"{out or new_work_dir(spark, 'person_activity')}/person_activity")


def activity_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.activity_by_age_sex(_activity(spark, data_dir).table, CONFIG)


def active_travel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return persons.active_travel_trend(_activity(spark, data_dir).table, tables.individuals, tables.households)


def active_enough_share(spark: SparkSession, data_dir: str, hours: float = 2.5) -> DataFrame:
    activity = _written_activity(spark, data_dir, new_work_dir(spark, "active_enough"))
    return active_enough.active_enough_share(activity, read_table(spark, data_dir, "individuals"), _donors(spark, data_dir), hours, CONFIG)


def inactive_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return spells.inactive_spells(_activity(spark, data_dir).table, tables.diary_days, _cohort(spark, data_dir).stages, tables.trips, CONFIG)


def household_joint_trips(spark: SparkSession, data_dir: str, minutes: int = 10, miles: float = 1.0) -> DataFrame:
    return joint_trips.household_joint_trips(read_table(spark, data_dir, "trips"), minutes, miles)


def day_mode_patterns(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Mode patterns of the days of England's adults, each trip counted once."""
    return day_patterns.day_mode_patterns(_england_context(spark, data_dir), share)


def bootstrap_standard_errors(spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int | None = None) -> DataFrame:
    tables = _tables(spark, data_dir)
    return bootstrap.bootstrap_standard_errors(_activity(spark, data_dir).table, tables.individuals, tables.households, resamples,
                                               CONFIG.seed if seed is None else seed)


def calibrate_person_weights(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Person weights fitted to the activity survey; the totals wanted and reached are written to ``out/totals``."""
    people, totals = calibration.calibrate_person_weights(
        _activity(spark, data_dir).table, read_table(spark, data_dir, "individuals"), _donors(spark, data_dir), CONFIG)
    write_table(totals, f"{out or new_work_dir(spark, 'calibration')}/totals")
    return people


def list_persons_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity(spark, data_dir)
    path = f"{new_work_dir(spark, 'persons_without_trips')}/persons_without_trips"
    return write_and_read_back(spark, activity.without_trips, path)


def fuse_surveys(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The fused table, written and read back; who is unmatched after each tier is written to ``out/match_coverage``."""
    work = out or new_work_dir(spark, "fusion")
    activity = _written_activity(spark, data_dir, work)
    result = fusion.fuse_surveys(activity, _donors(spark, data_dir), CONFIG.seed, CONFIG)
    write_table(result.coverage, f"{work}/match_coverage")
    return write_and_read_back(spark, result.fused, f"{work}/fused_persons")


def nearest_donor_fusion(spark: SparkSession, data_dir: str, seed: int | None = None, out: str | None = None) -> DataFrame:
    """The fusion with a donor for everyone, written and read back; the recipients of each tier are counted in ``out/match_tiers``."""
    work = out or new_work_dir(spark, "nearest_fusion")
    result = nearest.fuse_with_nearest(_written_activity(spark, data_dir, work), _donors(spark, data_dir), seed, CONFIG)
    fused = write_and_read_back(spark, result.fused, f"{work}/fused_persons")
    write_table(result.coverage, f"{work}/match_tiers")
    return fused


def fuse_chosen_columns(spark: SparkSession, data_dir: str, columns: Sequence[str] = DONOR_VALUE_COLUMNS,
                        seed: int | None = None, out: str | None = None) -> DataFrame:
    """Person activity with the chosen columns of one similar respondent, written and read back."""
    work = out or new_work_dir(spark, "fusion")
    donors = donor_plan.harmonise_donors(read_table(spark, data_dir, "activity_respondents"), CONFIG, sports=True)
    fused = fusion.fuse_chosen_columns(_written_activity(spark, data_dir, work), donors, columns, seed, CONFIG)
    return write_and_read_back(spark, fused, f"{work}/fused_persons")


def fusion_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donated values of the fused table (written once) against the donor survey, per region and age band."""
    return fusion.fusion_balance(fuse_surveys(spark, data_dir), _donors(spark, data_dir), CONFIG)


def fusion_holdout_check(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Held-out accuracy of the weighted hot deck on the activity survey's own respondents.

    The harmonised respondents are written once, so the draw's several passes read one table.
    """
    donors = write_and_read_back(spark, _donors(spark, data_dir), f"{new_work_dir(spark, 'holdout')}/donors")
    return fusion.fusion_holdout_check(donors, share, CONFIG.seed, CONFIG)


def fusion_holdout_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout.fusion_holdout_by_tier(_donors(spark, data_dir), CONFIG)


def repeated_fusion_draws(spark: SparkSession, data_dir: str, draws: int = 20) -> DataFrame:
    activity = _written_activity(spark, data_dir, new_work_dir(spark, "fusion_draws"))
    return fusion.repeated_fusion_draws(activity, _donors(spark, data_dir), draws, CONFIG.seed, CONFIG)


def run_survey_build(spark: SparkSession, data_dir: str, out: str | None = None, seed: int | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "survey_build")
    return _run_build(spark, data_dir, out, CONFIG.seed if seed is None else seed, CONFIG)


def build_from_tab_release(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole build from the lines of a tab-separated release; returns its person activity table."""
    out = out or new_work_dir(spark, "release_build")
    lines = spark.read.parquet(table_path(data_dir, "release_lines"))
    tables = read_release(spark, lines, read_table(spark, data_dir, "activity_respondents"), f"{out}/release")
    build_from_tables(spark, tables, out, CONFIG.seed, CONFIG)
    return read_table_at(spark, f"{out}/person_activity")
