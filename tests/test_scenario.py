import pytest

from diaryfuse import jobs
from diaryfuse.plans.scenario import build_cycling_scenario


def test_chances_and_switched_trips(spark):
    """One trip in five is cycled by men and none by women, all of three miles."""
    trips = spark.range(40_000).selectExpr(
        "id AS TripID", "id AS source_trip_id", "0 AS copy_no", "3D AS TripDisIncSW", "IF(id % 2 = 0, 'man', 'woman') AS agesex",
        "1D AS W5", "IF(id % 10 = 0, 1, 0) AS Cycled", "0D AS Pcyc", "0 AS now_cycle")
    found = build_cycling_scenario(trips)
    assert found.columns == trips.columns and found.count() == 40_000
    by_sex = {r.agesex: r for r in found.groupBy("agesex").agg({"Pcyc": "max", "now_cycle": "avg"}).collect()}
    assert by_sex["man"]["max(Pcyc)"] == pytest.approx((4000 + 20 * 0.1) / 20_020)
    assert by_sex["woman"]["max(Pcyc)"] == pytest.approx(20 * 0.1 / 20_020)
    assert by_sex["man"]["avg(now_cycle)"] == pytest.approx(0.4, abs=0.01)
    assert by_sex["woman"]["avg(now_cycle)"] < 0.001
    assert build_cycling_scenario(trips, uplift=1).where("now_cycle != Cycled").isEmpty()
    switched = found.where("now_cycle = 1").select("TripID")
    assert switched.exceptAll(build_cycling_scenario(trips, uplift=3).where("now_cycle = 1").select("TripID")).isEmpty()


def test_every_baseline_row_stays(spark, data_root):
    data_dir = f"{data_root}/odd"
    found = jobs.build_cycling_scenario(spark, data_dir)
    assert found.where("Pcyc IS NULL OR Pcyc NOT BETWEEN 0 AND 1 OR now_cycle < Cycled").isEmpty()
    assert found.count() == jobs.renumber_trips(spark, data_dir).count()
