"""Reference SQL (DuckDB dialect) for the output sink: a written table reads back as it was given."""

WRITTEN_HOUSEHOLDS_SQL = "SELECT * FROM households"
