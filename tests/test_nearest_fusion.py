"""The third tier against a search over every donor."""

from collections import Counter

import pytest

from diaryfuse import jobs
from diaryfuse.plans.nearest import fuse_with_nearest

KEYS = [("Sex_B01ID", "male"), ("HHoldGOR_B02ID", "region"), ("EthGroupTS_B02ID", "nonwhite"), ("BicycleFreq_B01ID", "bin_days_cycle_all_wk")]
STEPS = [("Age_B01ID", "ageband", 1), ("bin_WalkTime_h", "bin_dur_walk10_all_wk", 4)]


def distance(person, donor):
    total = 0
    for mine, theirs, cost in [(a, b, None) for a, b in KEYS] + STEPS:
        a, b = person[mine], donor[theirs]
        if a is not None and a >= 0:
            total += 12 if b is None else cost * abs(a - b) if cost else 12 * (a != b)
    return total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_everyone_has_one_of_the_nearest_donors(spark, data_root, scratch, folder):
    table = f"{data_root}/{folder}"
    fused = [r.asDict() for r in jobs.nearest_donor_fusion(spark, table, out=scratch).collect()]
    people = {r.IndividualID: r.asDict() for r in jobs.build_person_activity(spark, table).collect()}
    donors = [r.asDict() for r in jobs.harmonise_donors(spark, table).where("weightla_truepop > 0").collect()]
    assert sorted(r["IndividualID"] for r in fused) == sorted(people)
    plain = {r.IndividualID: r.asDict() for r in jobs.fuse_surveys(spark, table).collect()}
    assert all(r == {**plain[r["IndividualID"]], "distance": None} for r in fused if r["match_tier"] < 3)
    third = [r for r in fused if r["match_tier"] == 3]
    assert third and len(third) == len(people) - len(plain)
    for row in third:
        far = {(d["id"], d["weightla_truepop"]): distance(people[row["IndividualID"]], d) for d in donors}
        assert row["distance"] == min(distance(people[row["IndividualID"]], d) for d in donors)
        assert any(distance(people[row["IndividualID"]], d) == row["distance"] for d in donors
                   if (d["id"], d["weightla_truepop"]) == (row["id"], row["weightla_truepop"]))
        assert len(far) > 1
    counts = Counter(r["match_tier"] for r in fused)
    assert {r.match_tier: r.recipients for r in spark.read.parquet(f"{scratch}/match_tiers").collect()} == counts


def made(spark, people, donors):
    recipients = spark.createDataFrame(
        [(i, *keys, 60, 0) for i, keys in enumerate(people)],
        "IndividualID long, Age_B01ID int, Sex_B01ID int, HHoldGOR_B02ID int, EthGroupTS_B02ID int, bin_WalkTime_h int, BicycleFreq_B01ID int, WalkTime long, CycleTime long")
    pool = spark.createDataFrame(
        [(i, *keys, float(w), 1.0, 2.0, 3.0) for i, (keys, w) in enumerate(donors)],
        "id long, ageband int, male int, region int, nonwhite int, bin_dur_walk10_all_wk int, bin_days_cycle_all_wk int, "
        "weightla_truepop double, mets_sport_wk double, dur_walk10_healthrec_wk double, dur_cycle_rec_wk double")
    return recipients, pool


def test_shares_follow_weights_over_all_nearest_cells(spark):
    # Two donor cells are one age band away on either side, the third is further off.
    donors = [((12, 1, 1, 1, 1, 0), 1), ((12, 1, 1, 1, 1, 0), 2), ((14, 1, 1, 1, 1, 0), 5), ((13, 2, 1, 1, 1, 0), 90), ((13, 1, 1, 1, 1, 0), 0)]
    result = fuse_with_nearest(*made(spark, [(13, 1, 1, 1, 1, 0)] * 4000, donors))
    rows = result.fused.collect()
    assert {(r.match_tier, r.distance) for r in rows} == {(3, 1)}
    drawn = Counter(r.id for r in rows)
    for donor, share in ((0, 1 / 8), (1, 2 / 8), (2, 5 / 8)):
        assert abs(drawn[donor] / 4000 - share) < 4 * (share * (1 - share) / 4000) ** 0.5
    assert rows == fuse_with_nearest(*made(spark, [(13, 1, 1, 1, 1, 0)] * 4000, donors)).fused.collect()


def test_unknown_keys_and_no_donors(spark):
    donors = [((13, 1, None, 1, 1, 0), 1), ((13, 2, 5, 1, 1, 0), 1)]
    people = [(None, -8, -8, None, 1, None), (13, 1, 5, 1, 1, 0), (13, 1, -8, 1, 1, 0)]
    found = {r.IndividualID: (r.id, r.distance) for r in fuse_with_nearest(*made(spark, people, donors)).fused.collect()}
    assert found[0][1] == 0 and found[1][1] == 12 and found[2] == (0, 0)
    assert fuse_with_nearest(*made(spark, people, [(donors[0][0], 0)])).fused.count() == 0
