"""Reading the survey's Parquet tables and conforming them to the declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from diaryfuse.schemas import INPUT_SCHEMAS
from diaryfuse.sources.sinks import exists
from diaryfuse.sources.text import read_survey_table

# Tables whose floating NaN is read as a missing value: the donor survey's
# measures feed bins, flags and weights, where NaN would sort above every number.
NAN_AS_MISSING = {"activity_respondents"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, schema: T.StructType, nan_as_missing: bool = False) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    With ``nan_as_missing``, floating NaN becomes NULL. Missing columns are an
    error; extra columns are left out. A frame that already matches is
    returned as it is.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    exprs, unchanged = [], True
    for f in schema.fields:
        src = actual.get(f.name.lower())
        if src is None:
            raise ValueError(f"input lacks column {f.name}")
        e = _quote(src.name)
        if src.dataType != f.dataType:
            e = f"CAST({e} AS {f.dataType.simpleString()})"
            unchanged = False
        if nan_as_missing and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            e = f"nanvl({e}, NULL)"
            unchanged = False
        if src.name != f.name:
            unchanged = False
        exprs.append(f"{e} AS {_quote(f.name)}")
    if unchanged and [c.lower() for c in df.columns] == [f.name.lower() for f in schema.fields]:
        return df
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, conformed to its declared schema: ``<name>.tab``, tab-separated, if there is one, else Parquet."""
    delivered = f"{data_dir.rstrip('/')}/{name}.tab"
    if exists(spark, delivered):
        return read_survey_table(spark, delivered, INPUT_SCHEMAS[name])
    return conform(spark.read.parquet(table_path(data_dir, name)), INPUT_SCHEMAS[name], name in NAN_AS_MISSING)


class SurveyTables:
    """The diary survey's five tables and the activity survey's respondents.

    Each table is read when first used, so a job touches only its own inputs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def households(self) -> DataFrame:
        return self._read("households")

    @cached_property
    def individuals(self) -> DataFrame:
        return self._read("individuals")

    @cached_property
    def diary_days(self) -> DataFrame:
        return self._read("diary_days")

    @cached_property
    def trips(self) -> DataFrame:
        return self._read("trips")

    @cached_property
    def stages(self) -> DataFrame:
        return self._read("stages")

    @cached_property
    def activity_respondents(self) -> DataFrame:
        return self._read("activity_respondents")


def read_survey_tables(spark: SparkSession, data_dir: str) -> SurveyTables:
    return SurveyTables(spark, data_dir)
