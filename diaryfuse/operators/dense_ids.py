"""Consecutive row numbers 1..N in a global order, without a single-task window.

An unpartitioned ``row_number()`` moves every row into one task. Instead the
rows are range-partitioned on the order key (balanced by sampling, so a
clustered key range does not make one partition large) and sorted within each
partition. Each row's partition and its index inside the partition are stored
with it in a table under the shared checkpoint folder: later reads see frozen
positions whatever the file layout, and a retried task recomputes the same
positions because the order key is unique. A row's number is its partition's
offset plus its index; the offsets come from a table with one row per
partition, which is therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.session import new_work_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


class RowOrder:
    """Rows of ``df`` frozen in ascending ``order_cols`` order (which must be unique)."""

    def __init__(self, df: DataFrame, order_cols: list[str], partitions: int | None = None,
                 path: str | None = None):
        spark = df.sparkSession
        path = path or f"{new_work_dir(spark, 'row-order')}/rows"
        ordered = (df.repartitionByRange(partitions, *order_cols) if partitions
                   else df.repartitionByRange(*order_cols))
        positioned = (ordered.sortWithinPartitions(*order_cols)
                      .withColumn("_pos", F.monotonically_increasing_id())
                      .selectExpr("*", f"CAST(shiftright(_pos, {_INDEX_BITS}) AS INT) AS _part",
                                  f"_pos & {(1 << _INDEX_BITS) - 1} AS _idx")
                      .drop("_pos"))
        positioned.write.parquet(path)
        self.frozen = spark.read.parquet(path)

    def number(self, id_col: str, total_col: str | None = None, where: str | None = None,
               all_total_col: str | None = None) -> DataFrame:
        """Rows (those meeting the SQL ``where``, if given) numbered 1..n in order.

        ``total_col`` receives n, ``all_total_col`` the number of all rows.
        """
        chosen = "TRUE" if where is None else f"coalesce({where}, FALSE)"
        counts = self.frozen.groupBy("_part").agg(F.expr(f"count_if({chosen}) AS _n"), F.expr("count(1) AS _all"))
        offsets = counts.selectExpr(
            "_part",
            "coalesce(sum(_n) OVER (ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset",
            "sum(_n) OVER () AS _total",
            "sum(_all) OVER () AS _grand_total",
        )
        rows = self.frozen
        if where is not None:
            # Index among the chosen rows of the same partition; a partition is one
            # balanced key range, so this window never holds a large share of rows.
            rows = rows.where(chosen).withColumn(
                "_idx", F.expr("row_number() OVER (PARTITION BY _part ORDER BY _idx) - 1"))
        out = rows.join(F.broadcast(offsets), "_part").withColumn(id_col, F.expr("_offset + _idx + 1"))
        if total_col:
            out = out.withColumnRenamed("_total", total_col)
        if all_total_col:
            out = out.withColumnRenamed("_grand_total", all_total_col)
        return out.drop("_part", "_idx", "_offset", "_total", "_grand_total")
