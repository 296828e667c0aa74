"""Held-out accuracy of the hot deck: exact recovery where values depend only on the match cell."""

import math

from diaryfuse.plans.fusion import fusion_holdout_check, split_holdout

DONORS = ("id long, ageband int, male int, region int, nonwhite int, bin_dur_walk10_all_wk int, "
          "bin_days_cycle_all_wk int, weightla_truepop double, mets_sport_wk double, "
          "dur_walk10_healthrec_wk double, dur_cycle_rec_wk double")


def _cell_valued_donors(spark):
    """Made-up respondents: 24 cells of 30, values a function of the cell only, weights varying."""
    rows, rid = [], 0
    for age in (9, 13, 17):
        for male in (1, 2):
            for region in (3, 7):
                for walk in (1, 4):
                    for _ in range(30):
                        rid += 1
                        rows.append((rid, age, male, region, 1, walk, 0, 0.5 + (rid % 7), 10.0 * walk + region,
                                     float(age + male), float(region) / 2))
    return spark.createDataFrame(rows, DONORS)


def test_split_is_repeatable_and_disjoint(spark):
    donors = _cell_valued_donors(spark)
    held, pool = split_holdout(donors, 0.3, 7)
    again, _ = split_holdout(donors.repartition(5), 0.3, 7)
    ids = {r.id for r in held.select("id").collect()}
    assert ids == {r.id for r in again.select("id").collect()}
    assert not ids & {r.id for r in pool.select("id").collect()}
    assert held.count() + pool.count() == donors.count()
    assert 0.2 < len(ids) / donors.count() < 0.4


def test_cell_values_are_recovered_exactly(spark):
    got = {r.value_name: r for r in fusion_holdout_check(_cell_valued_donors(spark), 0.3, 11).collect()}
    assert set(got) == {"walkAPS", "cycleAPS", "mets_sport_wk"}
    for r in got.values():
        assert r.held_out > 0 and r.matched == r.held_out and r.compared == r.matched
        assert r.mean_abs_error == 0.0
        assert math.isclose(r.mean_true, r.mean_donated, rel_tol=1e-12)
        assert math.isclose(r.correlation, 1.0, rel_tol=1e-9)
