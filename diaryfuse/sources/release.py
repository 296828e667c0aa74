"""A survey release as lines of tab-separated text files, typed into the survey's tables.

Each file has its own column order, named in its first line; several files may form one table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from diaryfuse.functions.columns import is_missing_text_sql, literal, parse_text_number_sql, ref
from diaryfuse.schemas import INPUT_SCHEMAS, STAGES
from diaryfuse.sources.sinks import write_and_read_back, write_table

#: The survey's tables by the name that a release gives them.
TABLE_NAMES = {"household": "households", "individual": "individuals", "day": "diary_days", "trip": "trips",
               "stage": "stages"}


@dataclass(frozen=True)
class ReleaseTables:
    """The same tables as ``SurveyTables``, from a release."""

    households: DataFrame
    individuals: DataFrame
    diary_days: DataFrame
    trips: DataFrame
    stages: DataFrame
    activity_respondents: DataFrame


def _typed(name: str, kind: T.DataType) -> tuple[str, str]:
    """SQL of a column's value and of the test for unreadable text."""
    if isinstance(kind, T.TimestampType):
        known = f"NOT {is_missing_text_sql(name)}"
        value = f"CASE WHEN {known} THEN try_cast({ref(name)} AS TIMESTAMP) END"
        return value, f"({known} AND {value} IS NULL)"
    return parse_text_number_sql(name, kind.simpleString())


def read_release_table(lines: DataFrame, name: str) -> DataFrame:
    """One table of a release, with ``_line`` (file, number, text and columns) where a value is unreadable, else null.

    ``lines`` has ``FileID``, ``TableName``, ``LineNo`` and ``Line``. Columns are found by name, whatever
    their order or case, and others are ignored; a file without a needed column is an error. Spaces
    around values, carriage returns and blank lines do not count. Empty text and ``NA`` are null,
    whole numbers may end in ``.0``, and what cannot be read is null.
    """
    schema = INPUT_SCHEMAS[TABLE_NAMES[name]]
    kinds = {f.name: f.dataType for f in (STAGES if name == "stage" else schema).fields}
    lines = lines.where(f"TableName = {literal(name)}")
    wanted = f"array({', '.join(literal(c.lower()) for c in kinds)})"
    headers = lines.where("LineNo = 1").selectExpr(
        "FileID", r"transform(split(Line, '\t'), c -> lower(trim(BOTH ' \r' FROM c))) AS names")
    headers = headers.selectExpr("FileID", f"transform({wanted}, c -> CAST(array_position(names, c) AS INT) - 1) AS places")
    if headers.isEmpty():
        raise ValueError(f"the release has no {name} file")
    faulty = headers.where("array_contains(places, -1)").first()
    if faulty:
        lacking = [c for c, place in zip(kinds, faulty.places) if place < 0]
        raise ValueError(f"{name} file {faulty.FileID} lacks {', '.join(lacking)}")

    rows = lines.where(r"LineNo > 1 AND trim(BOTH ' \t\r' FROM Line) != ''").join(headers, "FileID")
    rows = rows.selectExpr("FileID", "LineNo", "Line", "places", r"split(Line, '\t') AS texts")
    cleaned = []
    for i, (column, kind) in enumerate(kinds.items()):
        text = rf"trim(BOTH ' \r' FROM get(texts, places[{i}]))"
        if isinstance(kind, T.IntegralType):
            text = f"regexp_replace({text}, '[.]0+$', '')"
        cleaned.append(f"{text} AS {ref(column)}")
    rows = rows.selectExpr("FileID", "LineNo", "Line", *cleaned)
    values, unreadable = [], []
    for f in schema.fields:
        value, bad = _typed(f.name, kinds[f.name])
        if isinstance(f.dataType, T.StringType):  # typed later, with the stage extract
            value = f"CASE WHEN {value} IS NOT NULL THEN {ref(f.name)} END"
        values.append(f"{value} AS {ref(f.name)}")
        unreadable.append(f"CASE WHEN {bad} THEN {literal(f.name)} END")
    rows = rows.selectExpr(*values, "FileID", "LineNo", "Line", f"array_compact(array({', '.join(unreadable)})) AS _bad")
    return rows.selectExpr(*map(ref, schema.fieldNames()), f"""CASE WHEN size(_bad) > 0 THEN struct(
        {literal(name)} AS TableName, FileID, LineNo, Line, _bad AS unreadable_columns) END AS _line""")


def read_release(spark: SparkSession, lines: DataFrame, respondents: DataFrame, out: str) -> ReleaseTables:
    """All tables of a release, written below ``out``; lines with unreadable values also go to ``out/quarantine``."""
    written = {table: write_and_read_back(spark, read_release_table(lines, name), f"{out}/{table}")
               for name, table in TABLE_NAMES.items()}
    write_table(reduce(DataFrame.unionByName, [t.where("_line IS NOT NULL").select("_line.*") for t in written.values()]),
                f"{out}/quarantine")
    return ReleaseTables(**{table: df.drop("_line") for table, df in written.items()}, activity_respondents=respondents)
