"""Weighted trip rates on hand-made rows, against a brute-force computation."""

import math
from collections import defaultdict
from decimal import Decimal

from diaryfuse import jobs
from diaryfuse.plans.rates import RATE_COLUMNS
from survey_fixture import write_survey

# Made-up rows: region 7 and unknown region -8 in England, region 10 outside it.
HOUSEHOLDS = [
    {"HouseholdID": 1, "HHoldGOR_B02ID": 7},
    {"HouseholdID": 2, "HHoldGOR_B02ID": 10},
    {"HouseholdID": 3, "HHoldGOR_B02ID": -8},
    {"HouseholdID": 4, "HHoldGOR_B02ID": 7, "SurveyYear": 2003},
]
PEOPLE = [
    {"IndividualID": 1, "HouseholdID": 1, "Age_B01ID": 13, "W2": 1.25},
    {"IndividualID": 2, "HouseholdID": 1, "Age_B01ID": 16, "W2": 0.75},  # no trips: counts in the denominator
    {"IndividualID": 3, "HouseholdID": 1, "Age_B01ID": 7, "W2": 2.0},  # a child: left out
    {"IndividualID": 4, "HouseholdID": 2, "Age_B01ID": 13, "W2": 1.0},  # outside England
    {"IndividualID": 5, "HouseholdID": 3, "Age_B01ID": 20, "W2": 0.5},
    {"IndividualID": 6, "HouseholdID": 1, "Age_B01ID": 14, "W2": 3.0, "W1": 0},  # kept no diary
    {"IndividualID": 7, "HouseholdID": 4, "Age_B01ID": 14, "W2": 1.0},  # household from before 2004
]
TRIPS = [
    {"TripID": 10, "IndividualID": 1, "MainMode_B03ID": 1, "W5": 1.5, "JJXSC": 7.0, "JD": 2.1, "TripDisIncSW": 0.3},
    {"TripID": 11, "IndividualID": 1, "MainMode_B03ID": 3, "W5": 1.0, "JJXSC": 1.0, "JD": 4.25, "TripDisIncSW": 1.0},
    # Two copies of one trip that differ in weight: the trip counts once, with the smaller copy.
    {"TripID": 12, "IndividualID": 1, "MainMode_B03ID": 3, "W5": 2.0, "JJXSC": 1.0, "JD": 3.0, "TripDisIncSW": 4.99},
    {"TripID": 12, "IndividualID": 1, "MainMode_B03ID": 3, "W5": 0.5, "JJXSC": 1.0, "JD": 3.0, "TripDisIncSW": 4.99},
    {"TripID": 13, "IndividualID": 1, "MainMode_B03ID": None, "W5": 1.0, "JJXSC": 1.0, "JD": None},
    {"TripID": 14, "IndividualID": 1, "MainMode_B03ID": 5, "W5": None, "JJXSC": 1.0},
    {"TripID": 15, "IndividualID": 1, "MainMode_B03ID": 5, "W5": 1.0, "JJXSC": 1.0, "SurveyYear": 2003},
    {"TripID": 20, "IndividualID": 3, "MainMode_B03ID": 1, "W5": 1.0, "JJXSC": 7.0},
    {"TripID": 30, "IndividualID": 4, "MainMode_B03ID": 5, "W5": 1.0, "JJXSC": 1.0},
    {"TripID": 40, "IndividualID": 5, "MainMode_B03ID": 5, "W5": 0.8, "JJXSC": 1.0, "JD": 12.5, "TripDisIncSW": 25.0},
    {"TripID": 50, "IndividualID": 6, "MainMode_B03ID": 5, "W5": 1.0, "JJXSC": 1.0},
    {"TripID": 60, "IndividualID": 99, "MainMode_B03ID": 5, "W5": 1.0, "JJXSC": 1.0},  # no such person
]


def _brute_force() -> dict:
    regions = {h["HouseholdID"]: h["HHoldGOR_B02ID"] for h in HOUSEHOLDS if h.get("SurveyYear", 2010) >= 2004}
    people = {}
    for p in PEOPLE:
        region = regions.get(p["HouseholdID"])
        if p.get("W1", 1) == 1 and 8 <= p["Age_B01ID"] <= 20 and region is not None and region < 10:
            people[p["IndividualID"]] = (region, Decimal(str(p["W2"])))
    per_region = defaultdict(lambda: [0, Decimal(0)])
    for region, w in people.values():
        per_region[region][0] += 1
        per_region[region][1] += w
    copies = defaultdict(list)
    for t in TRIPS:
        if t.get("SurveyYear", 2010) >= 2004:
            copies[t["TripID"]].append(t)
    cells = defaultdict(lambda: [0, None, None])
    for rows in copies.values():
        t = min(rows, key=lambda r: (r["IndividualID"], r["MainMode_B03ID"] is not None, r["MainMode_B03ID"] or 0,
                                     r["W5"] is not None, r["W5"] or 0))
        if t["IndividualID"] not in people:
            continue
        cell = cells[(people[t["IndividualID"]][0], t["MainMode_B03ID"])]
        cell[0] += 1
        if t["W5"] is not None:
            cell[1] = (cell[1] or Decimal(0)) + Decimal(str(t["W5"])) * Decimal(str(t["JJXSC"]))
        if t["W5"] is not None and t.get("JD") is not None:
            cell[2] = (cell[2] or Decimal(0)) + Decimal(str(t["W5"])) * Decimal(str(t["JD"]))
    out = {}
    for (region, mode), (n, wt, wm) in cells.items():
        n_people, wp = per_region[region]
        out[(region, mode)] = (n, None if wt is None else float(wt), None if wm is None else float(wm), n_people,
                               float(wp), None if wt is None else float(wt) / float(wp),
                               None if wm is None else float(wm) / float(wp))
    return out


def test_rates_match_brute_force(spark, tmp_path):
    folder = write_survey(spark, str(tmp_path / "survey"), households=HOUSEHOLDS, individuals=PEOPLE, trips=TRIPS)
    rates = jobs.trip_rates_by_mode(spark, folder)
    assert rates.columns == RATE_COLUMNS
    got = {(r.HHoldGOR_B02ID, r.MainMode_B03ID): tuple(r)[2:] for r in rates.collect()}
    want = _brute_force()
    assert set(got) == set(want) == {(7, 1), (7, 3), (7, None), (7, 5), (-8, 5)}
    for cell, values in want.items():
        for g, w in zip(got[cell], values):
            assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-12), (cell, got[cell], values)
    assert got[(7, 3)][:3] == (2, 1.5, 5.75)  # trip 12 once, its lighter copy
    assert got[(7, 1)][:3] == (1, 10.5, 3.15)  # a short walk counts seven times; its distance is already scaled


def test_mode_shares_by_distance_band(spark, tmp_path):
    folder = write_survey(spark, str(tmp_path / "survey"), households=HOUSEHOLDS, individuals=PEOPLE, trips=TRIPS)
    got = {(r.distance_band, r.MainMode_B03ID): (r.trips, r.weighted_trips, r.mode_share)
           for r in jobs.mode_share_by_distance(spark, folder).collect()}
    # Bands are closed on the left: 1.0 mile is band 2, 25 miles band 6; unknown lengths form a NULL band.
    assert got == {
        (1, 1): (1, 10.5, 1.0), (2, 3): (1, 1.0, 1.0), (3, 3): (1, 0.5, 1.0), (6, 5): (1, 0.8, 1.0),
        (None, None): (1, 1.0, 1.0), (None, 5): (1, None, None),
    }
