"""Bringing the written person activity table up to date when a corrected release arrives.

Both releases are compared by row hashes, which gives the people whose result can differ. Only they
are built again, from their own trips and stages; all others keep their rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.plans.cohort import load_survey_cohort
from diaryfuse.plans.persons import build_person_activity
from diaryfuse.schemas import PERSON_ACTIVITY_COLUMNS
from diaryfuse.session import new_work_dir
from diaryfuse.sources.release import ReleaseTables
from diaryfuse.sources.sinks import read_table_at, write_and_read_back, write_table
from diaryfuse.sources.tables import SurveyTables

Tables = SurveyTables | ReleaseTables


def changed_keys(before: DataFrame, after: DataFrame, key: str, links: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Values of ``key`` whose rows differ between two tables with the same columns, whatever the rows' order.

    ``links`` names columns that point to other tables, with their values that changed there (each once); a key with
    a row that points to one of these, in either table, has changed as well. Rows cancel out by their hashes, so each
    table is read once and a key's rows are summed before the shuffle.
    """
    links = links or {}

    def signed(table: DataFrame, sign: int) -> DataFrame:
        columns = [F.col(c) for c in sorted(before.columns)]
        gaps = F.array(*[c.isNull() for c in columns])  # a hash passes over nulls
        return table.select(key, *links, F.lit(sign).alias("sign"), F.xxhash64(*columns, gaps).alias("row"))

    both = signed(before, 1).unionAll(signed(after, -1)).where(F.col(key).isNotNull())
    linked = F.lit(False)
    for column, changed in links.items():
        both = both.join(changed.select(column, F.lit(True).alias(f"{column}_changed")), column, "left")
        linked |= F.col(f"{column}_changed").isNotNull()
    sums = both.groupBy(key).agg(
        F.sum("sign").alias("rows"), F.sum(F.col("row").cast("decimal(38,0)") * F.col("sign")).alias("sum"), F.max(linked).alias("linked"))
    return sums.where("rows != 0 OR sum != 0 OR linked").select(key)


def affected_people(before: Tables, after: Tables) -> DataFrame:
    """``IndividualID`` of everyone whose activity may differ: changes to them, their household, a trip of theirs or its stages.

    The changed households and trips are written first: read back, their size is known, and while they are few
    the trips need no shuffle to meet them.
    """
    spark = before.trips.sparkSession
    work = new_work_dir(spark, "changed_keys")
    households = write_and_read_back(spark, changed_keys(before.households, after.households, "HouseholdID"), f"{work}/households")
    staged = write_and_read_back(spark, changed_keys(before.stages, after.stages, "TripID"), f"{work}/trips")
    people = changed_keys(before.individuals, after.individuals, "IndividualID", {"HouseholdID": households})
    travellers = changed_keys(before.trips, after.trips, "IndividualID", {"HouseholdID": households, "TripID": staged})
    return people.unionAll(travellers).distinct()


def tables_of(people: DataFrame, tables: Tables) -> ReleaseTables:
    """The survey tables cut to some people, their trips and the stages of these."""
    trips = tables.trips.join(people, "IndividualID", "left_semi")
    return ReleaseTables(
        households=tables.households, individuals=tables.individuals.join(people, "IndividualID", "left_semi"),
        diary_days=tables.diary_days.join(people, "IndividualID", "left_semi"), trips=trips,
        stages=tables.stages.join(trips.select("TripID"), "TripID", "left_semi"), activity_respondents=tables.activity_respondents)


@dataclass(frozen=True)
class Correction:
    """``table``: person activity with ``change`` ('added', 'changed' or 'same'); ``counts``: people by change, 'removed' too."""

    table: DataFrame
    counts: DataFrame


def apply_corrections(path: str, before: Tables, after: Tables, config: SurveyConfig = DEFAULT_CONFIG) -> Correction:
    """Correct the person activity table at ``path``, built from the release ``before``, to the release ``after``.

    The table is replaced only after the corrected one has been written elsewhere, so a run that was stopped can be
    repeated. The result equals a full build on ``after``.
    """
    spark = before.trips.sparkSession
    work = new_work_dir(spark, "corrections")
    people = write_and_read_back(spark, affected_people(before, after), f"{work}/affected_people")
    earlier = read_table_at(spark, path)
    rebuilt = build_person_activity(load_survey_cohort(tables_of(people, after), config), None, config).table
    was = earlier.join(people, "IndividualID", "left_semi").select(
        F.col("IndividualID").alias("_id"), F.struct(*PERSON_ACTIVITY_COLUMNS).alias("_was"))
    now = rebuilt.select("IndividualID", F.struct(*PERSON_ACTIVITY_COLUMNS).alias("_now"))
    equal = reduce(lambda a, b: a & b, [F.col(f"_now.{c}").eqNullSafe(F.col(f"_was.{c}")) for c in PERSON_ACTIVITY_COLUMNS])
    change = F.when(F.col("_id").isNull(), "added").when(F.col("_now").isNull(), "removed").when(equal, "same").otherwise("changed")
    merged = now.join(was, F.col("IndividualID") == F.col("_id"), "full").select(change.alias("change"), F.coalesce("_now", "_was").alias("_row"))
    kept = earlier.join(people, "IndividualID", "left_anti").select(*PERSON_ACTIVITY_COLUMNS, F.lit("same").alias("change"))
    result = write_and_read_back(spark, kept.unionByName(merged.select("_row.*", "change")), f"{work}/corrected")
    table = result.where("change != 'removed'")
    write_table(table.drop("change"), path)
    return Correction(table, write_and_read_back(spark, result.groupBy("change").agg(F.count("*").alias("people")), f"{work}/changes"))
