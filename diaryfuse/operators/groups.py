"""Group-level flags attached back to every row of the group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_any_in_group(df: DataFrame, key: str, flag_col: str, out_col: str) -> DataFrame:
    """``out_col`` = 1 on every row whose ``key`` group has a row with ``flag_col`` = 1, else 0.

    A window, so ``df`` is computed once. It is meant for keys whose groups are
    small by nature, such as a person's trips in one week.
    """
    return df.withColumn(out_col, F.expr(
        f"CASE WHEN max(`{flag_col}` = 1) OVER (PARTITION BY `{key}`) THEN 1 ELSE 0 END"))
