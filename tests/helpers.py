import math

import duckdb

TABLES = ("households", "individuals", "diary_days", "trips", "stages", "activity_respondents")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_pandas(pdf) -> list:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_cell(v) for v in r) for r in pdf.values.tolist()), key=repr)


def rows_of_spark(df) -> list:
    return sorted((tuple(_cell(v) for v in r) for r in df.collect()), key=repr)
