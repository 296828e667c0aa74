"""Sequences of travel modes that many days have in common.

Patterns grow by one mode at a time. Each day keeps what is left of it after the earliest match of a pattern, so the
next mode is looked for there only; patterns that too few days have are dropped before they grow. Days that are left
with the same modes are carried as one row with their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.session import new_work_dir
from diaryfuse.sources.sinks import write_and_read_back


def day_mode_patterns(trips: DataFrame, share: float = 0.01, mode_col: str = "MainMode_B04ID") -> DataFrame:
    """Each pattern that at least ``share`` of all days have: ``pattern``, ``length``, ``days`` and ``share``.

    ``trips`` has one row for each trip, with ``DayID`` and ``TripID``, which gives the order. Trips without a mode do not count, nor
    do days without any. A day has a pattern if its modes occur there in this order, also with other trips in between.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    spark = trips.sparkSession
    work = new_work_dir(spark, "day_patterns")
    modes = trips.where(f"{mode_col} IS NOT NULL AND DayID IS NOT NULL").groupBy("DayID").agg(
        F.array_sort(F.collect_list(F.struct("TripID", F.col(mode_col).alias("mode")))).alias("trips"))
    rest = modes.select(F.lit("").alias("pattern"), F.expr("transform(trips, t -> t.mode) AS rest")).groupBy("pattern", "rest").agg(
        F.count("*").alias("days"))
    rest = write_and_read_back(spark, rest, f"{work}/days")
    total = rest.agg(F.sum("days")).first()[0] or 0
    levels = []
    while True:
        length = len(levels) + 1
        grown = rest.select("pattern", "rest", "days", F.explode(F.array_distinct("rest")).alias("mode")).selectExpr(
            f"concat(pattern, '{'>' if levels else ''}', mode) AS pattern", "days",
            "slice(rest, CAST(array_position(rest, mode) AS INT) + 1, size(rest)) AS rest")
        grown = write_and_read_back(spark, grown.groupBy("pattern", "rest").agg(F.sum("days").alias("days")), f"{work}/grown_{length}")
        frequent = write_and_read_back(spark, grown.groupBy("pattern").agg(F.sum("days").alias("days")).where(
            f"days >= {float(share)}D * {total} - 1e-6D"), f"{work}/patterns_{length}")
        levels.append(frequent.select("pattern", F.lit(length).alias("length"), "days", (F.col("days") / F.lit(max(1, total))).alias("share")))
        if frequent.isEmpty():
            return reduce(DataFrame.unionAll, levels)
        rest = grown.join(frequent.select("pattern"), "pattern", "left_semi").where("size(rest) > 0")
