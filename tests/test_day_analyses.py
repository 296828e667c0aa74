"""Joint trips, mode patterns and inactive spells against plain comparisons of everything with everything."""

import datetime
import itertools
from collections import defaultdict

import pytest

from diaryfuse import jobs
from diaryfuse.plans import persons_sql
from diaryfuse.plans.day_patterns import day_mode_patterns
from diaryfuse.plans.joint_trips import household_joint_trips
from diaryfuse.plans.spells import inactive_spells
from helpers import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("minutes, miles", [(10, 1.0), (25, 4.0), (0, 0.0)])
def test_joint_trips(spark, data_root, folder, minutes, miles):
    trips = jobs.read_table(spark, f"{data_root}/{folder}", "trips").dropDuplicates(["TripID"]).cache()
    households = defaultdict(list)
    for t in trips.collect():
        if None not in (t.HouseholdID, t.TravDay, t.MainMode_B04ID, t.IndividualID, t.TripTotalTime, t.TripDisIncSW):
            households[t.HouseholdID, t.TravDay, t.MainMode_B04ID].append(t)
    possible = defaultdict(list)
    for place, own in households.items():
        for a, b in itertools.permutations(own, 2):
            apart, far = abs(a.TripTotalTime - b.TripTotalTime), abs(a.TripDisIncSW - b.TripDisIncSW)
            if a.IndividualID < b.IndividualID and apart <= minutes and far <= miles + 1e-9:
                possible[a.IndividualID, b.IndividualID].append((apart, a.TripID, b.TripID, far, place))
    expected = set()
    for (one, other), pairs in possible.items():
        taken = set()
        for apart, a, b, far, place in sorted(pairs):
            if not {(1, a), (2, b)} & taken:
                taken |= {(1, a), (2, b)}
                expected.add((*place, one, other, a, b, apart, far))
    found = [tuple(r) for r in household_joint_trips(trips, minutes, miles).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert found or minutes == 0


def has(day, pattern):
    rest = iter(day)
    return all(mode in rest for mode in pattern)


def expected_patterns(days, share):
    found, level = {}, [()]
    modes = {m for d in days for m in d}
    while level:
        level = [p + (m,) for p in level for m in modes if sum(has(d, p + (m,)) for d in days) >= share * len(days) - 1e-6]
        found |= {">".join(map(str, p)): (len(p), sum(has(d, p) for d in days)) for p in level}
    return found


@pytest.mark.parametrize("folder, share", [("sf0.001", 0.01), ("sf0.001", 0.2), ("odd", 0.05)])
def test_patterns(spark, data_root, folder, share):
    table = f"{data_root}/{folder}"
    trips = jobs.build_trip_baseline(spark, table).where("copy_no = 0 AND MainMode_B04ID IS NOT NULL AND DayID IS NOT NULL").collect()
    days = defaultdict(list)
    for t in sorted(trips, key=lambda t: (t.source_trip_id, t.MainMode_B04ID)):
        days[t.DayID].append(t.MainMode_B04ID)
    expected = expected_patterns(list(days.values()), share)
    found = jobs.day_mode_patterns(spark, table, share).collect()
    assert {r.pattern: (r.length, r.days) for r in found} == expected and len(found) == len(expected)
    assert all(r.share == pytest.approx(r.days / len(days)) for r in found)


def test_repeated_modes_and_no_days(spark):
    trips = spark.createDataFrame([(d, 10 * d + i, m) for d, day in enumerate(["1115", "1511", "2", "5"]) for i, m in enumerate(map(int, day))],
                                  "DayID long, TripID long, MainMode_B04ID int")
    found = {r.pattern: r.days for r in day_mode_patterns(trips, 0.5).collect()}
    assert found == {"1": 2, "5": 3, "1>1": 2, "1>5": 2, "1>1>1": 2}
    assert day_mode_patterns(trips.where("DayID < 0")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spells_match_reference_sql(spark, data_root, folder):
    found = [tuple(r) for r in jobs.inactive_spells(spark, f"{data_root}/{folder}").collect()]
    assert sorted(found, key=repr) == sorted(duck(f"{data_root}/{folder}").execute(persons_sql.INACTIVE_SPELLS_SQL).fetchall(), key=repr)


def test_spells_cross_weeks_and_years_but_not_gaps(spark):
    day = lambda text: datetime.datetime.fromisoformat(text)
    dates = {1: ["2010-12-30", "2010-12-31", "2011-01-01", "2011-01-03"], 2: ["2010-05-01", "2010-05-03", "2010-05-03"], 3: [None], 4: ["2012-02-28", "2012-02-29", "2012-03-01"]}
    days = [(100 * p + i, p, d and day(d)) for p, own in dates.items() for i, d in enumerate(own)]
    people = spark.createDataFrame([(p,) for p in range(1, 6)], "IndividualID long")
    diary = spark.createDataFrame(days, "DayID long, IndividualID long, DiaryDate timestamp")
    # A bicycle stage on the second of two rows for one date, a car stage, and a walk of an unknown trip.
    stages = spark.createDataFrame([(202, 1, 2), (400, 1, 3), (401, 9, 1)], "DayID long, TripID long, StageMode_B04ID int")
    found = {r.IndividualID: tuple(r)[1:] for r in inactive_spells(people, diary, stages, spark.createDataFrame([(1,)], "TripID long")).collect()}
    on = lambda text: day(text).date()
    assert found == {1: (4, 0, 3, on("2010-12-30"), on("2011-01-01")), 2: (2, 1, 1, on("2010-05-01"), on("2010-05-01")),
                     3: (0, 0, 0, None, None), 4: (3, 0, 3, on("2012-02-28"), on("2012-03-01")), 5: (0, 0, 0, None, None)}
