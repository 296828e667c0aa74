"""Thresholds, bin edges and missing-value rules of single operators."""

from diaryfuse.functions import survey
from diaryfuse.functions.columns import parse_text_number
from diaryfuse.plans import cohort, donors
from diaryfuse.schemas import ACTIVITY_RESPONDENTS, INDIVIDUALS
from diaryfuse.operators.replicate import replicate_rows


def values(spark, data, schema, column):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(column).collect()]


def test_year_filter(spark):
    df = spark.createDataFrame([(2003,), (None,), (2004,), (2015,)], "SurveyYear int")
    assert sorted(r[0] for r in cohort.filter_survey_years(df).collect()) == [2004, 2015]


def test_adult_filter(spark):
    rows = [(7, 1), (21, 1), (8, 1), (20, 1), (12, 0), (None, 1), (12, None)]
    df = spark.createDataFrame(rows, "Age_B01ID int, W1 int")
    assert sorted(r[0] for r in cohort.filter_diary_adults(df).collect()) == [8, 20]


def test_region_filter(spark):
    df = spark.createDataFrame([(10,), (None,), (9,), (-8,)], "HHoldGOR_B02ID int")
    assert sorted(r[0] for r in cohort.filter_regions(df).collect()) == [-8, 9]


def test_replication(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "TripID long, MainMode_B03ID int")
    counts = {r[0]: r[1] for r in replicate_rows(df, "MainMode_B03ID = 1", 6).groupBy("TripID").count().collect()}
    assert counts == {1: 7, 2: 1, 3: 1}


def test_labels(spark):
    df = spark.createDataFrame([(15, 1), (16, 2), (15, -8), (None, 2)], "Age_B01ID int, Sex_B01ID int")
    got = [r[0] for r in df.select(survey.label_age_sex()).collect()]
    assert got == ["16.59Male", "60plusFemale", "16.59NA", "NAFemale"]


def test_donor_age_bands(spark):
    ages = [17, 18, 20, 21, 25, 26, 59, 60, 84, 85, None]
    got = values(spark, ages, "age int", survey.band_age("age"))
    assert got == [None, 8, 10, 11, 11, 12, 15, 16, 20, 21, None]


def test_donor_walk_bins(spark):
    got = values(spark, [None, 2.49, 2.5, 5.0, 10.0], "h double", survey.bin_donor_walking("h"))
    assert got == [1, 1, 2, 3, 4]


def test_donor_cycling_flag(spark):
    assert values(spark, [None, 0.75, 0.76], "d double", survey.flag_donor_cycling("d")) == [0, 0, 1]


def test_recipient_cycling_flag(spark):
    rows = [(1, 1), (2, None), (1, 2), (-9, 1), (8, 3), (8, 1)]
    df = spark.createDataFrame(rows, "BicycleFreq_B01ID int, Cycle12_B01ID int")
    assert [r[0] for r in df.select(survey.override_non_cyclists()).collect()] == [1, 1, 0, 0, 0, None]


def test_recipient_walk_bins_and_rounding(spark):
    minutes = [0, 3, 9, 11, 123, 124, 243, 244]
    df = spark.createDataFrame([(m,) for m in minutes], "m long")
    got = [(r[0], r[1]) for r in df.select(survey.minutes_to_hours("m").alias("h")).select(
        "h", survey.bin_recipient_walking("h")).collect()]
    assert [h for h, _ in got] == [0.0, 0.0, 0.2, 0.2, 2.0, 2.1, 4.0, 4.1]
    assert [b for _, b in got] == [1, 1, 2, 2, 2, 3, 3, 4]


def test_region_recode_is_exact(spark):
    names = ["London", "LONDON", " East", "East", "Yorkshire and the Humber", None]
    assert values(spark, names, "region string", survey.recode_region("region")) == [7, None, None, 6, None, None]


def test_stage_text(spark):
    texts = ["NA", "", " ", " 12 ", "1.50", "abc", "1e3", "NaN", None, ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    value, bad = parse_text_number("t", "double")
    got = [(r[0], r[1]) for r in df.select(value, bad).collect()]
    assert [v for v, _ in got] == [None, None, None, 12.0, 1.5, None, None, None, None, 0.5]
    assert [b for _, b in got] == [False, False, False, False, False, True, True, True, False, False]


def test_incomplete_donors_dropped_and_others_kept(spark):
    # Made-up respondents, one incomplete in each required field.
    rows = [(1, 30, 1, 0, None, None, None, 1.0, None, None, None, []),
            (None, 30, 1, 0, "East", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, []),
            (3, None, 1, 0, "East", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, []),
            (4, 30, 1, None, "East", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, [])]
    df = spark.createDataFrame(rows, ACTIVITY_RESPONDENTS)
    assert [r.id for r in donors.drop_incomplete_donors(df).collect()] == [1]


def test_cohort_keeps_people_without_household(spark):
    rows = [(1, 99, 2010, 1, 1, 1.0, 12, 1, 1, 1, 1, 1, 1, 1, 1)]
    people = spark.createDataFrame(rows, INDIVIDUALS)
    assert cohort.filter_diary_adults(cohort.filter_survey_years(people)).count() == 1
