"""The most similar donor cells for each recipient cell, over categorical and ordered keys.

The distance between two cells is a sum with one part for each key, so the nearest cells are found
one key at a time: a donor cell is carried to every value that recipients have of the first key, of all cells
that now agree there only the nearest ones stay, and the next key follows. Cells that differ in
several keys are never listed pair by pair. All tables have one row for each combination of categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = -1


@dataclass(frozen=True)
class KeyDistance:
    """What it costs if a key differs: ``cost``, or with ``stepwise`` that for each step between the two codes.

    A recipient's unknown key costs nothing; otherwise a donor's unknown key costs ``unknown``.
    """

    key: str
    cost: int
    stepwise: bool = False
    unknown: int = 12

    def sql(self, recipient: str, donor: str) -> str:
        known = f"{self.cost} * abs({recipient} - {donor})" if self.stepwise else f"IF({recipient} = {donor}, 0, {self.cost})"
        return f"CASE WHEN {recipient} < 0 THEN 0 WHEN {donor} < 0 THEN {self.unknown} ELSE {known} END"


def nearest_cells(recipient_cells: DataFrame, donor_cells: DataFrame, distances: Sequence[KeyDistance]) -> DataFrame:
    """Recipient cells with ``distance`` and ``nearest``: an array of all donor cells at that distance.

    Both sides have the keys as whole numbers, any negative one for unknown. An element of ``nearest`` has all columns of
    its donor cell. Without donor cells the result is empty.
    """
    keys = [d.key for d in distances]
    values = recipient_cells.agg(*[F.sort_array(F.collect_set(k)).alias(k) for k in keys]).first()
    cells = donor_cells.select(*[F.col(k).alias(f"_d_{k}") for k in keys], F.lit(0).alias("distance"),
                               F.array(F.struct(*donor_cells.columns)).alias("nearest"))
    for i, step in enumerate(distances):
        reached = F.explode(F.array(*[F.lit(v) for v in values[step.key]])) if values[step.key] else F.explode(F.expr("array()").cast("array<int>"))
        cells = cells.withColumn(step.key, reached).withColumn(
            "distance", F.expr(f"distance + {step.sql(step.key, f'_d_{step.key}')}"))
        rest = [*keys[:i + 1], *(f"_d_{k}" for k in keys[i + 1:])]
        cells = cells.groupBy(*rest).agg(F.min("distance").alias("distance"), F.collect_list(F.struct("distance", "nearest")).alias("_all"))
        cells = cells.select(*rest, "distance", F.expr(
            "flatten(transform(filter(_all, c -> c.distance = distance), c -> c.nearest)) AS nearest"))
    return recipient_cells.join(cells, keys)
