"""Reference SQL (DuckDB dialect) for the data-quality audits."""


def _missing_rows(table: str, columns: list[str], blank_text: tuple[str, ...] = ()) -> str:
    parts = []
    for c in columns:
        cond = f"{c} IS NULL"
        if c in blank_text:
            cond = f"({c} IS NULL OR trim({c}) IN ('', 'NA'))"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
                     f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS missing FROM {table}")
    return "\nUNION ALL ".join(parts)


def _columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def _missing_cells_sql() -> str:
    from diaryfuse.schemas import INPUT_SCHEMAS
    parts = []
    for table, schema in INPUT_SCHEMAS.items():
        blank = ("StageDistance", "StageTime") if table == "stages" else ()
        parts.append(_missing_rows(table, _columns(schema), blank))
    return "\nUNION ALL ".join(parts)


MISSING_CELLS_SQL = _missing_cells_sql()

DONOR_MISSING_CELLS_SQL = """
WITH complete AS (
  SELECT * EXCLUDE (sports) FROM activity_respondents
  WHERE id IS NOT NULL AND nonwhite IS NOT NULL AND age IS NOT NULL
),
per_column AS (
  UNPIVOT (
    SELECT COUNT(*) FILTER (WHERE id IS NULL) AS id, COUNT(*) FILTER (WHERE age IS NULL) AS age,
           COUNT(*) FILTER (WHERE male IS NULL) AS male, COUNT(*) FILTER (WHERE nonwhite IS NULL) AS nonwhite,
           COUNT(*) FILTER (WHERE region IS NULL) AS region,
           COUNT(*) FILTER (WHERE dur_walk10_all_wk IS NULL OR isnan(dur_walk10_all_wk)) AS dur_walk10_all_wk,
           COUNT(*) FILTER (WHERE days_cycle_all_wk IS NULL OR isnan(days_cycle_all_wk)) AS days_cycle_all_wk,
           COUNT(*) FILTER (WHERE weightla_truepop IS NULL OR isnan(weightla_truepop)) AS weightla_truepop,
           COUNT(*) FILTER (WHERE mets_sport_wk IS NULL OR isnan(mets_sport_wk)) AS mets_sport_wk,
           COUNT(*) FILTER (WHERE dur_walk10_healthrec_wk IS NULL OR isnan(dur_walk10_healthrec_wk))
             AS dur_walk10_healthrec_wk,
           COUNT(*) FILTER (WHERE dur_cycle_rec_wk IS NULL OR isnan(dur_cycle_rec_wk)) AS dur_cycle_rec_wk
    FROM complete
  ) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM per_column
UNION ALL SELECT 'ALL', CAST(SUM(missing) AS BIGINT) FROM per_column"""



def _link_sql(child: str, parent: str, key: str) -> str:
    orphan = f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
    return f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, '{key}' AS key_column, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE {key} IS NULL) AS null_keys, COUNT(*) FILTER (WHERE {orphan}) AS orphan_rows,
       COUNT(DISTINCT {key}) FILTER (WHERE {orphan}) AS missing_parents
FROM {child}"""


SURVEY_LINKS_SQL = " UNION ALL ".join([
    _link_sql("individuals", "households", "HouseholdID"), _link_sql("diary_days", "individuals", "IndividualID"),
    _link_sql("trips", "diary_days", "DayID"), _link_sql("trips", "individuals", "IndividualID"),
    _link_sql("trips", "households", "HouseholdID"), _link_sql("stages", "trips", "TripID")])
