"""Trips that members of a household made together, which the diary records once for each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME = ["HouseholdID", "TravDay", "MainMode_B04ID"]


def household_joint_trips(trips: DataFrame, minutes: int = 10, miles: float = 1.0) -> DataFrame:
    """Pairs of trips of two household members that are one joint trip.

    Both have the same household, travel day and mode, total times at most ``minutes`` and lengths at most ``miles`` apart; a
    null in any of these never matches. Of the possible pairs of two people, those with the least minutes apart are taken
    first, then by trip ids, and each trip is in one of their pairs at most. Rows with one ``TripID`` count once.

    Trips meet only in their own or a neighbouring band of total time, so a person with very many trips is not
    compared with everything of the household.
    """
    known = " AND ".join(f"{c} IS NOT NULL" for c in [*SAME, "IndividualID", "TripTotalTime", "TripDisIncSW"])
    found = trips.where(known).select(*SAME, "IndividualID", "TripID", "TripTotalTime", "TripDisIncSW").dropDuplicates(["TripID"])
    band = F.expr(f"CAST(floor(TripTotalTime / {max(1, int(minutes))}) AS INT)")
    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("IndividualID", "TripID", "TripTotalTime", "TripDisIncSW")]
    first = found.select(*SAME, band.alias("band"), *side("a"))
    second = found.select(*SAME, F.explode(F.array(band - 1, band, band + 1)).alias("band"), *side("b"))
    pairs = first.join(second, [*SAME, "band"]).where("IndividualID_a < IndividualID_b").withColumns({
        "minutes_apart": F.expr("abs(TripTotalTime_a - TripTotalTime_b)"), "miles_apart": F.expr("abs(TripDisIncSW_a - TripDisIncSW_b)"),
    }).where(f"minutes_apart <= {int(minutes)} AND miles_apart <= {float(miles)}D + 1e-9D")
    ordered = F.array_sort(F.collect_list(F.struct("minutes_apart", "TripID_a", "TripID_b", "miles_apart", *SAME)))
    accepted = F.aggregate("_pairs", F.filter("_pairs", lambda p: F.lit(False)), lambda taken, p: F.when(
        F.exists(taken, lambda t: (t["TripID_a"] == p["TripID_a"]) | (t["TripID_b"] == p["TripID_b"])), taken).otherwise(F.concat(taken, F.array(p))))
    return pairs.groupBy("IndividualID_a", "IndividualID_b").agg(ordered.alias("_pairs")).select(
        "IndividualID_a", "IndividualID_b", F.inline(accepted)).select(
        *SAME, "IndividualID_a", "IndividualID_b", "TripID_a", "TripID_b", "minutes_apart", "miles_apart")
