"""Statistics from sums of floating-point numbers agree with reference SQL up to rounding."""

import math

import pytest

from diaryfuse import jobs
from diaryfuse.plans import fusion_sql, persons_sql
from diaryfuse.plans.holdout import fusion_holdout_by_tier
from helpers import duck


def _rows(pdf) -> list:
    return sorted([tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)
                   for row in pdf.itertuples(index=False)], key=lambda row: row[:2])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", [
    ("active_travel_trend", persons_sql.ACTIVE_TRAVEL_TREND_SQL),
    ("active_enough_share", fusion_sql.ACTIVE_ENOUGH_SHARE_SQL),
    ("fusion_holdout_by_tier", fusion_sql.HOLDOUT_BY_TIER_SQL),
])
def test_job_agrees_with_reference_sql(spark, data_root, folder, name, sql):
    got = getattr(jobs, name)(spark, f"{data_root}/{folder}").toPandas()
    want = duck(f"{data_root}/{folder}").execute(sql).df()
    assert list(got.columns) == list(want.columns)
    got, want = _rows(got), _rows(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-8, abs=1e-9)


def test_holdout_of_four_respondents_by_hand(spark, data_root):
    """Two men of 30 match on six keys; the third is of another ethnicity and falls back; the fourth has no match."""
    columns = ("id long, ageband int, male int, region int, nonwhite int, bin_dur_walk10_all_wk int, "
               "bin_days_cycle_all_wk int, weightla_truepop double, mets_sport_wk double, "
               "dur_walk10_healthrec_wk double, dur_cycle_rec_wk double")
    donors = spark.createDataFrame([
        (1, 13, 1, 1, 1, 1, 0, 1.0, 10.0, 2.0, 5.0),
        (2, 13, 1, 1, 1, 1, 0, 3.0, 20.0, 4.0, 5.0),
        (3, 13, 1, 1, 2, 1, 0, 1.0, 50.0, None, 5.0),
        (4, 20, 2, 1, 1, 1, 0, 1.0, 90.0, 1.0, 5.0),
    ], columns)
    found = {(r.match_tier, r.value): r for r in fusion_holdout_by_tier(donors).collect()}
    assert len(found) == 6
    sport = found[1, "mets_sport_wk"]
    assert (sport.respondents, sport.own_mean, sport.donated_mean, sport.mean_abs_error) == pytest.approx((2, 15, 15, 10))
    assert sport.corr == pytest.approx(-1)
    # From all four-key donors: the first is 10 off (weight 3) or 40 off (weight 1), the second 10 or 30 off.
    assert sport.four_key_abs_error == pytest.approx(((30 + 40) / 4 + (10 + 30) / 2) / 2)
    fallback = found[2, "mets_sport_wk"]
    assert (fallback.respondents, fallback.mean_abs_error) == pytest.approx((1, (40 + 3 * 30) / 4))
    assert fallback.corr is None and found[1, "cycleAPS"].corr is None
    assert found[2, "walkAPS"].respondents == 1 and found[2, "walkAPS"].own_mean is None


def test_holdout_rows_follow_distinct_values_not_respondents(spark):
    """Respondents with ids of their own add no rows to the sums of their match cell."""
    from diaryfuse.config import DEFAULT_CONFIG
    from diaryfuse.plans.holdout import _value_sums, _with_match_tier

    alike = spark.range(200).selectExpr(
        "id", "13 AS ageband", "1 AS male", "1 AS region", "1 AS nonwhite", "1 AS bin_dur_walk10_all_wk",
        "0 AS bin_days_cycle_all_wk", "1D AS weightla_truepop", "CAST(id % 2 AS DOUBLE) AS mets_sport_wk",
        "2D AS dur_walk10_healthrec_wk", "5D AS dur_cycle_rec_wk")
    assert _value_sums(_with_match_tier(alike, DEFAULT_CONFIG), DEFAULT_CONFIG).count() == 3 * (2 + 1 + 1)
