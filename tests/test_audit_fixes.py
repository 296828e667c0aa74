"""Groups without known values, values that do not vary, and releases in tab-separated text."""

import pytest

from diaryfuse import jobs
from diaryfuse.plans.fusion import fusion_holdout_check
from diaryfuse.plans.persons import activity_by_age_sex
from diaryfuse.schemas import INPUT_SCHEMAS
from diaryfuse.sources.text import read_survey_table
from helpers import rows_of_spark

DIARY_TABLES = ("households", "individuals", "diary_days", "trips", "stages")


def test_share_of_cyclists_is_null_where_no_flag_is_known(spark):
    rows = [(1, 13, 1, 60, 60, 0, None), (2, 13, 1, 0, 0, 0, 1)]
    people = spark.createDataFrame(rows, "HHoldGOR_B02ID int, Age_B01ID int, Sex_B01ID int, WalkTime long, utilWalkTime long, "
                                         "CycleTime long, BicycleFreq_B01ID int")
    assert {r.HHoldGOR_B02ID: r.regular_cyclist_share for r in activity_by_age_sex(people).collect()} == {1: None, 2: 1.0}


def test_hold_out_check_with_missing_and_constant_values(spark, data_root):
    donors = jobs._donors(spark, f"{data_root}/sf0.01")
    donors = donors.withColumn("mets_sport_wk", donors.mets_sport_wk * 0 + 5).selectExpr(
        *[c if c != "dur_walk10_healthrec_wk" else f"IF(id % 3 = 0, NULL, {c}) AS {c}" for c in donors.columns])
    found = {r.value_name: r for r in fusion_holdout_check(donors).collect()}
    assert len({r.matched for r in found.values()}) == 1  # people with a donor, whatever the donor's values
    assert found["mets_sport_wk"].correlation is None
    assert found["walkAPS"].compared < found["walkAPS"].matched


def test_build_from_tab_separated_text_equals_that_from_parquet(spark, data_root, scratch):
    source, release = f"{data_root}/sf0.001", f"{scratch}/release"
    for name in DIARY_TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.select(*reversed(table.columns)).write.option("sep", "\t").option("header", True).option(
            "nullValue", "NA").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{release}/{name}.tab")
    spark.read.parquet(f"{source}/activity_respondents.parquet").write.parquet(f"{release}/activity_respondents.parquet")
    for job in (jobs.build_trip_baseline, jobs.fuse_surveys):
        assert rows_of_spark(job(spark, release)) == rows_of_spark(job(spark, source))


def test_reader_wants_every_column_and_reads_codes_with_a_point(spark, scratch):
    spark.createDataFrame([("TravDay\tDayID",), (" 7.0\t12",), ("NA\t13",)], "value string").coalesce(1).write.text(f"{scratch}/t")
    schema = "DayID long, TravDay int"
    from pyspark.sql.types import StructType

    assert [tuple(r) for r in read_survey_table(spark, f"{scratch}/t", StructType.fromDDL(schema)).collect()] == [(12, 7), (13, None)]
    with pytest.raises(ValueError, match="lacks column"):
        read_survey_table(spark, f"{scratch}/t", INPUT_SCHEMAS["trips"])


def test_cohort_tables_and_coverage_are_written(spark, data_root, scratch):
    table = f"{data_root}/sf0.001"
    jobs.load_survey_cohort(spark, table, f"{scratch}/c")
    for name in DIARY_TABLES[:1] + DIARY_TABLES[2:]:
        assert spark.read.parquet(f"{scratch}/c/{name}").agg({"SurveyYear": "min"}).first()[0] == 2004
    jobs.fuse_surveys(spark, table, f"{scratch}/f")
    assert rows_of_spark(spark.read.parquet(f"{scratch}/f/match_coverage")) == rows_of_spark(jobs.report_match_coverage(spark, table))


def test_ordered_tables_come_in_order(spark, data_root):
    trips = [(r.TripID, r.HHoldGOR_B02ID) for r in jobs.order_trips(spark, f"{data_root}/sf0.001").collect()]
    stages = [r.TripID for r in jobs.order_stages(spark, f"{data_root}/sf0.001").collect()]
    assert trips == sorted(trips) and stages == sorted(stages) and stages


def test_large_weights_are_summed(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for name in ("households", "individuals", "trips"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "trips":
            table = table.withColumn("W5", table.W5 * 0 + 1e9)
        table.write.parquet(f"{scratch}/d/{name}.parquet")
    assert max(r.weighted_trips for r in jobs.trip_rates_by_mode(spark, f"{scratch}/d").collect()) >= 1e9
