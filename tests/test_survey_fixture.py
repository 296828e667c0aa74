"""The whole build on a hand-sized survey whose results were worked out by hand."""

import pytest

from diaryfuse import jobs
from survey_fixture import write_survey


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    return write_survey(spark, str(tmp_path_factory.mktemp("survey")))


def test_trip_baseline(spark, survey):
    rows = {r.TripID: r for r in jobs.build_trip_baseline(spark, survey).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert [(rows[i].source_trip_id, rows[i].copy_no) for i in range(1, 5)] == [(10, 0), (20, 0), (30, 0), (60, 0)]
    assert [(rows[i].source_trip_id, rows[i].copy_no) for i in range(5, 11)] == [(10, c) for c in range(1, 7)]
    first, second, third, fourth = rows[1], rows[2], rows[3], rows[4]
    assert (first.Cycled, first.cyclist, first.agesex) == (0, 1, "16.59Male")
    assert (second.Cycled, second.cyclist) == (1, 1)
    assert (fourth.Cycled, fourth.cyclist, fourth.agesex) == (0, 0, "60plusFemale")
    assert (first.SumWStageDistance, first.SumWStageTime, first.SumutilWStageTime) == (0.75, 16, 16)
    assert (second.SumWStageDistance, second.SumWStageTime) == (1.0, 21)
    assert (second.SumutilWStageDistance, second.SumutilWStageTime) == (0.5, 11)
    assert (second.SumCStageDistance, second.SumCStageTime) == (5.0, 30)
    assert (third.SumWStageTime, third.SumutilWStageTime, third.SumutilWStageDistance) == (60, 0, 0.0)
    assert (fourth.SumWStageTime, fourth.SumCStageTime) == (0, 0)
    assert all(rows[i].SumWStageTime == 16 for i in range(5, 11))
    assert all((r.now_cycle, r.Pcyc) == (0, 0.0) for r in rows.values())


def test_person_activity(spark, survey):
    rows = {r.IndividualID: r for r in jobs.build_person_activity(spark, survey).collect()}
    assert sorted(rows) == [1, 2, 5]
    one = rows[1]
    assert (one.WalkTime, one.utilWalkTime, one.CycleTime) == (193, 123, 30)
    # 123 minutes is exactly 2.05 hours: half to even gives 2.0, so bin 2
    assert (one.WalkTime_h, one.utilWalkTime_h, one.CycleTime_h, one.bin_WalkTime_h) == (3.2, 2.0, 0.5, 2)
    assert (one.BicycleFreq_B01ID, rows[2].BicycleFreq_B01ID, rows[5].BicycleFreq_B01ID) == (1, 0, 0)
    assert (rows[2].WalkTime, rows[2].WalkTime_h, rows[2].bin_WalkTime_h) == (0, 0.0, 1)


def test_persons_without_trips(spark, survey):
    assert [r.IndividualID for r in jobs.list_persons_without_trips(spark, survey).collect()] == [2]


def test_donors(spark, survey):
    rows = {r.id: r for r in jobs.harmonise_donors(spark, survey).collect()}
    assert sorted(rows) == [100, 101, 102]
    assert (rows[100].ageband, rows[100].male, rows[100].nonwhite, rows[100].region) == (13, 1, 1, 7)
    assert (rows[100].bin_dur_walk10_all_wk, rows[101].bin_dur_walk10_all_wk) == (2, 2)
    assert (rows[102].ageband, rows[102].male, rows[102].dur_walk10_all_wk) == (16, 2, 0.0)
    assert (rows[102].bin_dur_walk10_all_wk, rows[102].bin_days_cycle_all_wk) == (1, 0)


def test_fusion(spark, survey):
    rows = {r.IndividualID: r for r in jobs.fuse_surveys(spark, survey).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].match_tier == 1 and rows[1].id in (100, 101)
    assert (rows[2].match_tier, rows[2].id, rows[2].walkAPS) == (2, 102, 2.5)
    coverage = {r.tier: (r.recipients, r.unmatched) for r in jobs.report_match_coverage(spark, survey).collect()}
    assert coverage == {1: (3, 2), 2: (3, 1)}


def test_orphan_stage_and_quarantine(spark, survey):
    assert [(r.SurveyYear, r.orphan_stages, r.orphan_trips) for r in
            jobs.quarantine_orphan_stages(spark, survey).collect()] == [(2010, 1, 1)]


def test_repeated_draws_pool_to_the_weighted_mean(spark, survey):
    draws = 400
    rows = {r.IndividualID: r for r in jobs.repeated_fusion_draws(spark, survey, draws=draws).collect()}
    one = rows[1]
    assert (one.match_tier, one.draws, one.distinct_donors) == (1, draws, 2)
    # donor 100 (weight 1) gives 1.5 walking hours, donor 101 (weight 3) gives 0.5
    mean, sd = 0.25 * 1.5 + 0.75 * 0.5, 0.5 * (0.25 * 0.75) ** 0.5 * 2
    assert abs(one.walkAPS_mean - mean) < 3 * sd / draws ** 0.5
    assert (rows[2].draws, rows[2].walkAPS_mean, rows[2].walkAPS_between_var) == (draws, 2.5, 0.0)
