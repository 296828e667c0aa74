"""Bootstrap errors against plain resampling in memory, and means against the trend's formula."""

import numpy as np
import pytest

from diaryfuse import jobs
from diaryfuse.plans import bootstrap


def plain(rows, quantile, resamples=4000):
    """Statistic and its error for rows of (cluster, weight, hours)."""
    clusters = sorted({r[0] for r in rows})
    order = sorted(rows, key=lambda r: r[2])
    place = np.array([clusters.index(r[0]) for r in order])
    weight, hours = np.array([r[1] for r in order]), np.array([r[2] for r in order])

    def value(times):
        w = weight * times[place]
        return w @ hours / w.sum() if quantile is None else hours[np.searchsorted(np.cumsum(w), quantile * w.sum() * (1 - 1e-12))]

    draw = np.random.default_rng(7)
    found = [value(np.bincount(draw.integers(len(clusters), size=len(clusters)), minlength=len(clusters))) for _ in range(resamples)]
    return value(np.ones(len(clusters))), np.std(found)


@pytest.mark.parametrize("block", [2048, 7])
def test_errors_equal_plain_resampling(spark, data_root, block):
    table = f"{data_root}/sf0.01"
    activity = jobs.build_person_activity(spark, table)
    people, homes = jobs.read_table(spark, table, "individuals"), jobs.read_table(spark, table, "households")
    kinds = [("mean", None), ("median", 0.5), ("upper", 0.9)]
    found = {(r.SurveyYear, r.measure, r.statistic): r for r in bootstrap.bootstrap_standard_errors(
        activity, people, homes, statistics=kinds, clusters_per_block=block).collect()}
    rows = activity.join(people.select("IndividualID", "SurveyYear", "W2"), "IndividualID").join(
        homes.select("HouseholdID", "PSUID"), "HouseholdID").where("W2 > 0").collect()
    years = {r.SurveyYear for r in rows}
    assert len(found) == len(years) * 2 * len(kinds)
    for year in sorted(years)[:4]:
        for measure, column in bootstrap.MEASURES:
            own = [(r.PSUID, r.W2, r[column] / 60) for r in rows if r.SurveyYear == year]
            for name, quantile in kinds:
                value, error = plain(own, quantile)
                got = found[year, measure, name]
                assert (got.people, got.clusters) == (len(own), len({r[0] for r in own}))
                assert got.estimate == pytest.approx(value, rel=1e-9)
                assert abs(got.se - error) <= max(0.2 * error, 0.02), (year, measure, name, got.se, error)
    trend = {r.SurveyYear: r for r in jobs.active_travel_trend(spark, table).collect()}
    assert all(found[y, m, "mean"].estimate == pytest.approx(trend[y][m], rel=1e-9) for y in years for m in ("walk_h", "cycle_h"))


def test_draws_of_all_blocks_are_one_draw():
    draws = np.stack([np.concatenate([bootstrap._draws(s, 2010, 12, b, 5, 40) for b in range(3)], axis=1) for s in range(50)])
    assert (draws.sum(axis=2) == 12).all() and abs(draws.var() - 11 / 12) < 0.05


def test_seed_and_odd_rows(spark, data_root):
    one, same = (sorted(map(tuple, jobs.bootstrap_standard_errors(spark, f"{data_root}/odd", resamples=60).collect())) for _ in range(2))
    assert one and all(a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9) for a, b in zip(one, same))
    assert all((r[6] is None) == (r[4] == 1) for r in one)
