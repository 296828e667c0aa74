"""Reference SQL (DuckDB dialect) for the donor recodes."""

REGION_CODE = """CASE region WHEN 'North East' THEN 1 WHEN 'North West' THEN 2 WHEN 'Yorkshire' THEN 3
  WHEN 'East Midlands' THEN 4 WHEN 'West Midlands' THEN 5 WHEN 'East' THEN 6 WHEN 'London' THEN 7
  WHEN 'South East' THEN 8 WHEN 'South West' THEN 9 END"""

AGE_BAND = """CASE WHEN age >= 18 AND age < 21 THEN age - 10 WHEN age >= 21 AND age < 26 THEN 11
  WHEN age >= 26 AND age < 30 THEN 12 WHEN age >= 30 AND age < 40 THEN 13 WHEN age >= 40 AND age < 50 THEN 14
  WHEN age >= 50 AND age < 60 THEN 15 WHEN age >= 60 AND age < 65 THEN 16 WHEN age >= 65 AND age < 70 THEN 17
  WHEN age >= 70 AND age < 75 THEN 18 WHEN age >= 75 AND age < 80 THEN 19 WHEN age >= 80 AND age < 85 THEN 20
  WHEN age >= 85 THEN 21 END"""

WALK_BIN = """CASE WHEN COALESCE(dur_walk10_all_wk, 0) < 2.5 THEN 1 WHEN COALESCE(dur_walk10_all_wk, 0) < 5 THEN 2
  WHEN COALESCE(dur_walk10_all_wk, 0) < 10 THEN 3 ELSE 4 END"""

CYCLING_FLAG = "CASE WHEN days_cycle_all_wk > 0.75 THEN 1 ELSE 0 END"

DONOR_CTE = f"""
donors AS (
  SELECT id, age, CASE male WHEN 1 THEN 1 WHEN 0 THEN 2 END AS male,
         CASE nonwhite WHEN 0 THEN 1 WHEN 1 THEN 2 END AS nonwhite,
         {REGION_CODE} AS region,
         COALESCE(dur_walk10_all_wk, 0) AS dur_walk10_all_wk, days_cycle_all_wk, weightla_truepop,
         mets_sport_wk, dur_walk10_healthrec_wk, dur_cycle_rec_wk,
         {AGE_BAND} AS ageband, {WALK_BIN} AS bin_dur_walk10_all_wk, {CYCLING_FLAG} AS bin_days_cycle_all_wk
  FROM activity_respondents
  WHERE id IS NOT NULL AND nonwhite IS NOT NULL AND age IS NOT NULL AND age > 17 AND age < 85
)
"""

HARMONISED_DONORS_SQL = f"WITH {DONOR_CTE} SELECT * FROM donors"

COMPLETE_DONORS_SQL = """
SELECT id, age, male, nonwhite, region, dur_walk10_all_wk, days_cycle_all_wk, weightla_truepop,
       mets_sport_wk, dur_walk10_healthrec_wk, dur_cycle_rec_wk
FROM activity_respondents WHERE id IS NOT NULL AND nonwhite IS NOT NULL AND age IS NOT NULL"""

DONOR_AGES_SQL = "SELECT id, age FROM activity_respondents WHERE age > 17 AND age < 85"

DONOR_TABLE_SQL = "SELECT * FROM activity_respondents"

REGION_CODES_SQL = f"SELECT id, region, {REGION_CODE} AS region_code FROM activity_respondents"

SEX_CODES_SQL = "SELECT id, male, CASE male WHEN 1 THEN 1 WHEN 0 THEN 2 END AS sex_code FROM activity_respondents"

ETHNICITY_CODES_SQL = """
SELECT id, nonwhite, CASE nonwhite WHEN 0 THEN 1 WHEN 1 THEN 2 END AS eth_code FROM activity_respondents"""

AGE_BANDS_SQL = f"SELECT id, age, {AGE_BAND} AS ageband FROM activity_respondents"

DONOR_WALK_BINS_SQL = f"SELECT id, dur_walk10_all_wk, {WALK_BIN} AS bin_dur_walk10_all_wk FROM activity_respondents"

DONOR_CYCLING_FLAGS_SQL = f"SELECT id, days_cycle_all_wk, {CYCLING_FLAG} AS bin_days_cycle_all_wk FROM activity_respondents"
