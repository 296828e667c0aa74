"""Consecutive numbering, tab-separated reading and table writing."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from diaryfuse.operators.dense_ids import RowOrder
from diaryfuse.schemas import HOUSEHOLDS
from diaryfuse.sources.sinks import is_complete, write_and_read_back
from diaryfuse.sources.text import read_survey_table


def test_numbering_equals_a_global_row_number(spark):
    random.seed(11)
    keys = random.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(k, k % 4) for k in keys], "key long, grp int").repartition(13)
    order = RowOrder(df, ["key"], partitions=6)
    got = sorted((r.key, r.n, r.total) for r in order.number("n", total_col="total").collect())
    want = sorted((k, i + 1, 5000) for i, k in enumerate(sorted(keys)))
    assert got == want
    sub = sorted((r.key, r.n, r.total, r.every) for r in
                 order.number("n", total_col="total", where="grp = 0", all_total_col="every").collect())
    chosen = sorted(k for k in keys if k % 4 == 0)
    assert sub == sorted((k, i + 1, len(chosen), 5000) for i, k in enumerate(chosen))
    reference = df.withColumn("n", F.row_number().over(Window.orderBy("key")))
    assert sorted(reference.select("key", "n").collect()) == sorted((k, n) for k, n, _ in got)


def test_tab_separated_release(spark, scratch):
    path = f"{scratch}/household.tab"
    with open(path, "w") as f:
        f.write("W3\tHouseholdID\tHHoldGOR_B02ID\tSurveyYear\tExtra\tPSUID\tHHoldNumPeople\tHHoldAreaType_B01ID\n")
        f.write("1.5\t1\t7.0\t2010\tx\t5\t1\t1\n")
        f.write(" \t2\tNA\t2011\ty\t5\t1\t1\n")
        f.write("2.0\t3\t 9 \t\tz\t5\t1\t1\n")
    df = read_survey_table(spark, path, HOUSEHOLDS)
    rows = sorted(df.collect())
    assert df.columns == [f.name for f in HOUSEHOLDS.fields]
    assert [(r.HouseholdID, r.HHoldGOR_B02ID, r.SurveyYear, r.W3) for r in rows] == [
        (1, 7, 2010, 1.5), (2, None, 2011, None), (3, 9, None, 2.0)]
    with open(path, "w") as f:
        f.write("HouseholdID\tCluster\n1\t5\n")
    with pytest.raises(ValueError, match="lacks column PSUID"):
        read_survey_table(spark, path, HOUSEHOLDS)


def test_write_replaces_old_content(spark, scratch):
    target = f"{scratch}/table"
    old = spark.createDataFrame([(i,) for i in range(10)], "x long")
    write_and_read_back(spark, old, target)
    new = spark.createDataFrame([(100,), (101,)], "x long")
    for _ in range(2):
        back = write_and_read_back(spark, new, target)
        assert sorted(r.x for r in back.collect()) == [100, 101]
    assert is_complete(spark, target)
    assert not is_complete(spark, f"{scratch}/missing")
