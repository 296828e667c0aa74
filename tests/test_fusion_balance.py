"""The fusion balance check against a brute-force computation, and on the survey tables."""

import math

import pandas as pd
import pytest

from diaryfuse import jobs
from diaryfuse.plans.fusion import BALANCE_VALUES, fusion_balance

FUSED = "IndividualID long, HHoldGOR_B02ID int, Age_B01ID int, walkAPS double, cycleAPS double, mets_sport_wk double"
DONORS = ("id long, region int, ageband int, weightla_truepop double, dur_walk10_healthrec_wk double, "
          "dur_cycle_rec_wk double, mets_sport_wk double")


def _brute_force(fused: pd.DataFrame, donors: pd.DataFrame) -> dict:
    out = {}
    donors = donors[(donors.weightla_truepop > 0) & donors.region.notna() & donors.ageband.notna()].copy()
    donors["walkAPS"] = donors.dur_walk10_healthrec_wk / 2
    donors["cycleAPS"] = donors.dur_cycle_rec_wk
    cells = set(zip(fused.HHoldGOR_B02ID, fused.Age_B01ID)) | set(zip(donors.region, donors.ageband))
    for region, age in cells:
        f = fused[(fused.HHoldGOR_B02ID == region) & (fused.Age_B01ID == age)]
        d = donors[(donors.region == region) & (donors.ageband == age)]
        row = {"recipients": len(f), "donors": len(d), "donor_weight": float(d.weightla_truepop.sum())}
        for v in BALANCE_VALUES:
            known = d[d[v].notna()]
            row[f"fused_mean_{v}"] = f[v].mean() if f[v].notna().any() else None
            row[f"donor_mean_{v}"] = ((known.weightla_truepop * known[v]).sum() / known.weightla_truepop.sum()
                                      if len(known) else None)
        out[(region, age)] = row
    return out


def _close(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_balance_matches_brute_force(spark):
    fused_rows = [
        (1, 1, 8, 1.0, 0.5, 10.0), (2, 1, 8, 3.0, None, 20.0), (3, 1, 9, 2.0, 1.0, None),
        (4, 2, 8, None, None, None), (5, 3, 10, 0.0, 0.0, 0.0),
    ]
    donor_rows = [
        (10, 1, 8, 2.0, 4.0, 1.0, 12.0), (11, 1, 8, 1.0, None, 2.0, 30.0), (12, 1, 8, 0.0, 100.0, 100.0, 100.0),
        (13, 1, 9, 1.5, 2.0, None, 5.0), (14, 2, 8, 1.0, 6.0, 0.0, None), (15, 4, 12, 3.0, 1.0, 1.0, 1.0),
        (16, None, 8, 1.0, 1.0, 1.0, 1.0), (17, 1, None, 1.0, 1.0, 1.0, 1.0),
    ]
    fused = spark.createDataFrame(fused_rows, FUSED)
    donors = spark.createDataFrame(donor_rows, DONORS)
    got = {(r.HHoldGOR_B02ID, r.Age_B01ID): r.asDict() for r in fusion_balance(fused, donors).collect()}
    want = _brute_force(pd.DataFrame(fused_rows, columns=[c.split()[0] for c in FUSED.split(", ")]),
                        pd.DataFrame(donor_rows, columns=[c.split()[0] for c in DONORS.split(", ")]))
    assert set(got) == set(want)
    for cell, row in want.items():
        for name, value in row.items():
            assert _close(value, got[cell][name]), (cell, name, value, got[cell][name])
        for v in BALANCE_VALUES:
            fm, dm = got[cell][f"fused_mean_{v}"], got[cell][f"donor_mean_{v}"]
            expected = None if fm is None or dm is None else fm - dm
            assert _close(expected, got[cell][f"diff_{v}"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_balance_covers_every_fused_person(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    balance = jobs.fusion_balance_check(spark, data_dir)
    fused = jobs.fuse_surveys(spark, data_dir).count()
    assert balance.agg({"recipients": "sum"}).first()[0] == fused
    assert balance.select("HHoldGOR_B02ID", "Age_B01ID").distinct().count() == balance.count()
