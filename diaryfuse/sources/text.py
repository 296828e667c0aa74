"""Tab-separated survey releases.

Survey releases often ship as tab-separated text with a header. Columns are
bound by header name, not by position, and each declared column is cast from
trimmed text, so a lone space or ``NA`` in a numeric column reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from diaryfuse.functions.columns import is_missing_text_sql


def read_survey_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      sep: str = "\t") -> DataFrame:
    """Read a delimited file with a header.

    With ``schema``, every declared column is looked up by name (a missing one is an
    error) and cast from trimmed text (empty, blank and ``NA`` give NULL; text that does not parse
    gives NULL). Without one, types are inferred.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).option("nullValue", "NA").csv(path)
    text = reader.csv(path)  # every column as a string
    present = {c.lower(): c for c in text.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        kind = f.dataType.simpleString()
        if src is None:
            raise ValueError(f"{path} lacks column {f.name}")
        raw = f"`{src}`"
        value = raw if isinstance(f.dataType, T.StringType) else f"try_cast(trim({raw}) AS {kind})"
        if isinstance(f.dataType, T.IntegralType):  # some releases write codes as 7.0
            value = f"try_cast(regexp_replace(trim({raw}), '[.]0+$', '') AS {kind})"
        cols.append(f"CASE WHEN NOT {is_missing_text_sql(src)} THEN {value} END AS `{f.name}`")
    return text.selectExpr(*cols)
