"""Building from the lines of a tab-separated release."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from diaryfuse import jobs
from diaryfuse.schemas import INPUT_SCHEMAS
from diaryfuse.sources.release import TABLE_NAMES, read_release_table
from helpers import rows_of_spark


def _number(text, kind):
    text = text.strip()
    try:
        if kind == "double":
            return float(text)
        return int(text.removesuffix(".0"))
    except ValueError:
        return None


def _parsed(lines: list, table: str) -> dict:
    """The table's columns, read line by line."""
    kinds = {f.name: f.dataType.simpleString() for f in INPUT_SCHEMAS[table].fields}
    found, header = {c: [] for c in kinds}, {}
    for file, number, line in lines:
        texts = line.rstrip("\r").split("\t")
        if number == 1:
            header[file] = texts
        elif line.strip():
            row = dict(zip(header[file], texts))
            for c, kind in kinds.items():
                found[c].append(row[c].strip().removesuffix(".0") if kind in ("string", "timestamp") else _number(row[c], kind))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_build_equals_that_of_tables_parsed_line_by_line(spark, data_root, scratch, folder):
    source = f"{data_root}/{folder}"
    for name, table in TABLE_NAMES.items():
        lines = duckdb.sql(f"SELECT FileID, LineNo, Line FROM read_parquet('{source}/release_lines.parquet') "
                           f"WHERE TableName = '{name}' ORDER BY FileID, LineNo").fetchall()
        pq.write_table(pa.table(_parsed(lines, table)), f"{scratch}/{table}.parquet")
    got = jobs.build_from_tab_release(spark, source, f"{scratch}/build")
    want = jobs.build_person_activity(spark, scratch)
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want) != []
    for table in ("trip_baseline", "persons_without_trips", "fused_persons", "release/quarantine"):
        assert spark.read.parquet(f"{scratch}/build/{table}").columns


def test_household_lines_by_hand(spark):
    """The lines are made up for the test."""
    names = "W3\tExtra\tHouseholdID\tPSUID\tSurveyYear\tHHoldGOR_B02ID\tHHoldNumPeople\tHHoldAreaType_B01ID\r"
    lines = [(1, "household", 1, names), (1, "household", 2, " 0.5\tx\t7\t 1 \t2008.0\tNA\t\tn/k\r"), (1, "household", 3, " \r"),
             (2, "household", 1, names), (2, "household", 2, "1\tx\t8\t1\t2009\t3\t2\t1")]
    kinds = "FileID long, TableName string, LineNo int, Line string"
    found = {r.HouseholdID: r for r in read_release_table(spark.createDataFrame(lines, kinds), "household").collect()}
    assert tuple(found[7])[:7] == (7, 1, 2008, None, None, None, 0.5)
    assert found[7]._line.unreadable_columns == ["HHoldAreaType_B01ID"] and found[7]._line.LineNo == 2
    assert tuple(found[8]) == (8, 1, 2009, 3, 2, 1, 1.0, None)
    lines[3] = (2, "household", 1, names.replace("PSUID", "Cluster"))
    with pytest.raises(ValueError, match="household file 2 lacks PSUID"):
        read_release_table(spark.createDataFrame(lines, kinds), "household")
