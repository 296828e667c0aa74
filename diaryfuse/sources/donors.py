"""The activity survey's respondents: the donor source of the fusion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diaryfuse.schemas import ACTIVITY_RESPONDENTS
from diaryfuse.sources.tables import conform


def read_donor_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the typed respondent table from Parquet.

    All rows and columns are kept, including missing and repeated ids and the
    ``sports`` list; floating NaN becomes NULL.
    """
    return conform(spark.read.parquet(path), ACTIVITY_RESPONDENTS, nan_as_missing=True)
