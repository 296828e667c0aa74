"""Row replication: count selected rows several times, without a union of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replicate_rows(df: DataFrame, condition: str, extra: int, copy_col: str = "copy_no") -> DataFrame:
    """Give each row where the SQL ``condition`` holds ``extra`` more copies.

    Copies are numbered ``0..extra`` in ``copy_col`` (0 is the original);
    other rows, including those where the condition is NULL, keep one row with
    ``copy_no`` 0. A narrow ``explode``: no shuffle, no union of frames.
    """
    if extra < 0:
        raise ValueError("extra must be >= 0")
    return df.withColumn(copy_col, F.expr(
        f"explode(sequence(0, CASE WHEN {condition} THEN {int(extra)} ELSE 0 END))"))
