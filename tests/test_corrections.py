"""Corrections of a written table, on a made-up release of a few rows."""

import dataclasses

from pyspark.sql import functions as F

from diaryfuse.plans.cohort import load_survey_cohort
from diaryfuse.plans.corrections import affected_people, apply_corrections, changed_keys
from diaryfuse.plans.persons import build_person_activity
from diaryfuse.sources.release import ReleaseTables
from diaryfuse.sources.tables import read_survey_tables


def test_changed_keys(spark):
    make = lambda rows: spark.createDataFrame(rows, "k int, a int, b int")
    before = make([(1, 1, None), (2, 1, 2), (2, 3, 4), (3, 5, 5), (4, 0, 0), (None, 1, 1), (6, 7, 7)])
    after = make([(1, None, 1), (2, 3, 4), (2, 1, 2), (3, 5, 6), (5, 0, 0), (6, 7, 7), (6, 7, 7)])
    assert sorted(r.k for r in changed_keys(before, after, "k").collect()) == [1, 3, 4, 5, 6]
    assert changed_keys(before, before.orderBy("b"), "k").isEmpty()


def test_keys_linked_to_a_change(spark):
    make = lambda rows: spark.createDataFrame(rows, "k int, a int, b int")
    before = make([(1, 10, 1), (2, 20, 1), (2, 20, 1), (3, None, 1), (4, 10, None), (None, 10, 1), (5, 20, 2)])
    after = make([(1, 11, 1), (2, 20, 1), (2, 20, 1), (3, None, 1), (4, 10, None), (None, 10, 1), (5, 20, 2), (6, 10, 1)])
    changed = {"a": spark.createDataFrame([(10,)], "a int"), "b": spark.createDataFrame([(2,)], "b int")}
    found = lambda *links: sorted(r.k for r in changed_keys(before, after, "k", {c: changed[c] for c in links}).collect())
    assert (found(), found("a"), found("a", "b")) == ([1, 6], [1, 4, 6], [1, 4, 5, 6])


def test_people_linked_in_one_release_only_and_one_scan_of_each_trip_table(spark, data_root):
    tables = read_survey_tables(spark, f"{data_root}/sf0.001")
    before = ReleaseTables(**{f.name: getattr(tables, f.name) for f in dataclasses.fields(ReleaseTables)})
    trip = before.trips.where("HouseholdID IS NOT NULL").orderBy("TripID").first()
    after = dataclasses.replace(
        before, households=before.households.where(f"HouseholdID != {trip.HouseholdID}"),
        stages=before.stages.withColumn("StageTime", F.expr("IF(TripID % 50 = 0, '999', StageTime)")))
    found = affected_people(before, after)
    links = f"SELECT IndividualID FROM {{t}} WHERE HouseholdID = {trip.HouseholdID}"
    expected = {r.IndividualID for r in spark.sql(
        f"{links.format(t='{people}')} UNION {links.format(t='{trips}')} UNION SELECT t.IndividualID FROM {{trips}} t "
        "LEFT SEMI JOIN {stages} s ON t.TripID = s.TripID AND s.TripID % 50 = 0 AND NOT s.StageTime <=> '999'",
        people=before.individuals, trips=before.trips, stages=before.stages).collect()}
    assert {r.IndividualID for r in found.collect()} == expected and trip.IndividualID in expected
    leaves = found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").split("\n")
    assert sum("TripPurpose_B01ID" in leaf for leaf in leaves) == 2


def test_only_affected_people_are_rebuilt(spark, data_root, scratch):
    tables = read_survey_tables(spark, f"{data_root}/sf0.001")
    names = [f.name for f in dataclasses.fields(ReleaseTables)]
    before = ReleaseTables(**{n: getattr(tables, n) for n in names})
    full = build_person_activity(load_survey_cohort(before)).table
    full.write.parquet(f"{scratch}/activity")
    built = {r.IndividualID: tuple(r) for r in full.collect()}
    leaver, walker = sorted(i for i, r in built.items() if r[12] > 0)[:2]
    after = dataclasses.replace(
        before, individuals=before.individuals.where(f"IndividualID != {leaver}"), trips=before.trips.where(f"IndividualID != {walker}"))
    assert {r.IndividualID for r in affected_people(before, after).collect()} == {leaver, walker}
    result = apply_corrections(f"{scratch}/activity", before, after)
    found = {r.IndividualID: r for r in result.table.collect()}
    assert set(found) == set(built) - {leaver}
    assert found[walker].change == "changed" and found[walker].WalkTime == 0
    assert all(tuple(r)[:-1] == built[i] and r.change == "same" for i, r in found.items() if i != walker)
    assert {r.change: r.people for r in result.counts.collect()} == {"removed": 1, "changed": 1, "same": len(built) - 2}
    again = apply_corrections(f"{scratch}/activity", after, after).table
    assert {r.change for r in again.collect()} == {"same"} and again.count() == len(built) - 1
    back = apply_corrections(f"{scratch}/activity", after, before).table
    assert {r.IndividualID: r.change for r in back.collect() if r.change != "same"} == {leaver: "added", walker: "changed"}
