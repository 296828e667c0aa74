"""Data-quality audits returned as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_sql(df: DataFrame, name: str) -> str:
    """NULL, or NaN for floating columns."""
    c = f"`{name}`"
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return f"({c} IS NULL OR isnan({c}))"
    return f"{c} IS NULL"


def missing_cells(df: DataFrame, table_name: str | None = None,
                  extra_missing: Mapping[str, str] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``rows`` and ``missing`` (plus ``table_name``).

    A single aggregate counts every column in one scan; the result is then
    unpivoted. ``extra_missing`` adds SQL conditions that also count as
    missing for a column (such as blank text).
    """
    extra_missing = dict(extra_missing or {})
    columns = columns or df.columns
    aggs = [F.expr("count(1) AS _rows")]
    for i, name in enumerate(columns):
        cond = missing_sql(df, name)
        if name in extra_missing:
            cond = f"({cond} OR {extra_missing[name]})"
        aggs.append(F.expr(f"count_if({cond}) AS _m{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', _m{i}" for i, name in enumerate(columns))
    head = [f"'{table_name}' AS table_name"] if table_name is not None else []
    return wide.selectExpr("_rows", f"stack({len(columns)}, {pairs}) as (column_name, missing)").selectExpr(
        *head, "column_name", "_rows AS rows", "CAST(missing AS BIGINT) AS missing")
