"""Per-trip totals read only the stages they count."""

import re

from diaryfuse.plans.stages import attach_stage_totals, stage_sums_by_trip
from diaryfuse.sources.stage_extract import read_stage_extract
from diaryfuse.sources.tables import read_table


def test_other_stages_are_left_out_where_they_are_read(spark, data_root):
    sums = stage_sums_by_trip(read_stage_extract(read_table(spark, f"{data_root}/sf0.001", "stages")).stages)
    plan = sums._jdf.queryExecution().sparkPlan().toString()
    assert "StageMode_B04ID" in re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)


def test_totals_of_trips_with_other_unknown_and_no_stages(spark):
    stages = spark.createDataFrame(
        [(1, 1, 0.5, 12), (1, 1, 0.25, 3), (1, 4, 9.0, 30), (2, 4, 9.0, 30), (3, None, 1.0, 5), (4, 2, None, 7), (None, 1, 1.0, 20)],
        "TripID bigint, StageMode_B04ID int, StageDistance double, StageTime int")
    trips = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 17), (5, None), (None, 1)], "TripID bigint, TripPurpose_B01ID int")
    found = {r.TripID: tuple(r)[2:] for r in attach_stage_totals(trips, stage_sums_by_trip(stages)).collect()}
    assert found == {1: (0.75, 15, 0.5, 12, 0, 0), 4: (0, 0, 0, 0, 0, 7)} | dict.fromkeys((2, 3, 5, None), (0,) * 6)
