"""Reference SQL (DuckDB dialect) for person activity."""

from diaryfuse.plans.cohort_sql import COHORT_CTES
from diaryfuse.plans.trips_sql import BASELINE_CTES

# Minutes -> hours with one decimal, exact halves to even, in integer arithmetic.
def hours(m: str) -> str:
    return (f"(CASE WHEN {m} % 6 > 3 OR ({m} % 6 = 3 AND ({m} // 6) % 2 = 1) "
            f"THEN {m} // 6 + 1 ELSE {m} // 6 END) / 10.0")


CYCLING_FLAG = """CASE WHEN Cycle12_B01ID IN (2, 3) THEN 0
       WHEN BicycleFreq_B01ID IN (1, 2) THEN 1
       WHEN BicycleFreq_B01ID IN (3, 4, 5, 6, 7, -8, -9, -10) THEN 0 END"""

ACTIVITY_CTES = BASELINE_CTES + f""",
people_region AS (
  SELECT c.IndividualID, c.HouseholdID, c.Age_B01ID, c.Sex_B01ID, c.CarAccess_B01ID,
         {CYCLING_FLAG.replace('Cycle12_B01ID', 'c.Cycle12_B01ID').replace('BicycleFreq_B01ID', 'c.BicycleFreq_B01ID')} AS BicycleFreq_B01ID,
         c.WalkFreq_B01ID, c.Cycle12_B01ID, c.NSSec_B03ID, c.IndIncome2002_B02ID, c.EthGroupTS_B02ID,
         h.HHoldGOR_B02ID
  FROM cohort c JOIN households_y h ON c.HouseholdID = h.HouseholdID
  WHERE h.HHoldGOR_B02ID < 10
),
person_totals AS (
  SELECT IndividualID, SUM(SumWStageTime) AS w, SUM(SumutilWStageTime) AS u, SUM(SumCStageTime) AS cy
  FROM baseline GROUP BY IndividualID
),
minutes AS (
  SELECT p.*, CAST(COALESCE(t.w, 0) AS BIGINT) AS WalkTime, CAST(COALESCE(t.u, 0) AS BIGINT) AS utilWalkTime,
         CAST(COALESCE(t.cy, 0) AS BIGINT) AS CycleTime, t.IndividualID IS NOT NULL AS has_trips
  FROM people_region p LEFT JOIN person_totals t ON p.IndividualID = t.IndividualID
),
activity_h AS (
  SELECT *, {hours('WalkTime')} AS WalkTime_h, {hours('utilWalkTime')} AS utilWalkTime_h,
         {hours('CycleTime')} AS CycleTime_h
  FROM minutes
),
activity_all AS (
  SELECT *, CASE WHEN utilWalkTime_h <= 0 THEN 1 WHEN utilWalkTime_h <= 2 THEN 2
                 WHEN utilWalkTime_h <= 4 THEN 3 ELSE 4 END AS bin_WalkTime_h
  FROM activity_h
),
activity AS (SELECT * EXCLUDE (has_trips) FROM activity_all)
"""

PERSON_ACTIVITY_SQL = f"WITH {ACTIVITY_CTES} SELECT * FROM activity"

PERSONS_WITHOUT_TRIPS_SQL = f"""WITH {ACTIVITY_CTES}
SELECT * FROM activity a WHERE NOT EXISTS (SELECT 1 FROM baseline b WHERE b.IndividualID = a.IndividualID)"""

PERSON_TOTALS_SQL = f"""WITH {BASELINE_CTES}
SELECT IndividualID, CAST(SUM(SumWStageTime) AS BIGINT) AS WalkTime,
       CAST(SUM(SumutilWStageTime) AS BIGINT) AS utilWalkTime, CAST(SUM(SumCStageTime) AS BIGINT) AS CycleTime
FROM baseline GROUP BY IndividualID"""

PERSON_TRIPS_SQL = f"""WITH {ACTIVITY_CTES}
SELECT a.IndividualID, b.TripID, b.SumWStageTime, b.SumutilWStageTime, b.SumCStageTime
FROM activity a LEFT JOIN baseline b ON a.IndividualID = b.IndividualID"""

PEOPLE_REGIONS_SQL = f"""WITH {COHORT_CTES}
SELECT c.IndividualID, c.HouseholdID, h.HHoldGOR_B02ID FROM cohort c JOIN households_y h ON c.HouseholdID = h.HouseholdID"""

PERSON_HOURS_SQL = f"WITH {ACTIVITY_CTES} SELECT IndividualID, WalkTime_h, utilWalkTime_h, CycleTime_h FROM activity"

PERSON_WALK_BINS_SQL = f"WITH {ACTIVITY_CTES} SELECT IndividualID, utilWalkTime_h, bin_WalkTime_h FROM activity"

CYCLING_FREQUENCY_FLAGS_SQL = """
SELECT IndividualID, BicycleFreq_B01ID AS BicycleFreq_raw,
  CASE WHEN BicycleFreq_B01ID IN (1, 2) THEN 1 WHEN BicycleFreq_B01ID IN (3, 4, 5, 6, 7, -8, -9, -10) THEN 0 END
    AS BicycleFreq_B01ID
FROM individuals"""

NON_CYCLIST_OVERRIDES_SQL = f"SELECT IndividualID, Cycle12_B01ID, {CYCLING_FLAG} AS BicycleFreq_B01ID FROM individuals"

ACTIVITY_BY_AGE_SEX_SQL = f"""WITH {ACTIVITY_CTES}
SELECT HHoldGOR_B02ID,
  COALESCE(CASE WHEN Age_B01ID < 16 THEN '16.59' WHEN Age_B01ID >= 16 THEN '60plus' END, 'NA')
  || COALESCE(CASE Sex_B01ID WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END, 'NA') AS agesex,
  COUNT(*) AS people,
  CAST(SUM(WalkTime) AS DOUBLE) / CAST(COUNT(*) * 60 AS DOUBLE) AS mean_walk_h,
  CAST(SUM(utilWalkTime) AS DOUBLE) / CAST(COUNT(*) * 60 AS DOUBLE) AS mean_util_walk_h,
  CAST(SUM(CycleTime) AS DOUBLE) / CAST(COUNT(*) * 60 AS DOUBLE) AS mean_cycle_h,
  COUNT(*) FILTER (WHERE BicycleFreq_B01ID = 1) AS regular_cyclists,
  CAST(COUNT(*) FILTER (WHERE BicycleFreq_B01ID = 1) AS DOUBLE) / NULLIF(CAST(COUNT(BicycleFreq_B01ID) AS DOUBLE), 0)
    AS regular_cyclist_share,
  COUNT(*) FILTER (WHERE WalkTime = 0 AND CycleTime = 0) AS inactive
FROM activity GROUP BY ALL"""

ACTIVE_TRAVEL_TREND_SQL = f"""WITH {ACTIVITY_CTES},
weighted AS (
  SELECT i.SurveyYear, h.PSUID, i.W2, a.WalkTime / 60.0::DOUBLE AS walk, a.CycleTime / 60.0::DOUBLE AS cycle
  FROM activity a JOIN individuals i USING (IndividualID) JOIN households h ON h.HouseholdID = a.HouseholdID
  WHERE i.W2 > 0 AND NOT isnan(i.W2)
),
means AS (
  SELECT SurveyYear, COUNT(*) AS people, COUNT(DISTINCT PSUID) AS clusters, SUM(W2) AS total,
         SUM(W2 * walk) / SUM(W2) AS walk_h, SUM(W2 * cycle) / SUM(W2) AS cycle_h
  FROM weighted GROUP BY SurveyYear
),
deviations AS (
  SELECT SurveyYear, SUM(W2 * (walk - walk_h)) AS zw, SUM(W2 * (cycle - cycle_h)) AS zc
  FROM weighted JOIN means USING (SurveyYear) GROUP BY SurveyYear, PSUID
)
SELECT SurveyYear, people, clusters, walk_h,
       SQRT(clusters / NULLIF(clusters - 1, 0) * SUM(zw * zw)) / total AS walk_se, cycle_h,
       SQRT(clusters / NULLIF(clusters - 1, 0) * SUM(zc * zc)) / total AS cycle_se
FROM means JOIN deviations USING (SurveyYear) GROUP BY SurveyYear, people, clusters, total, walk_h, cycle_h"""

# Spells by counting, for each inactive day, the days back to which all dates are inactive diary days.
INACTIVE_SPELLS_SQL = f"""WITH {ACTIVITY_CTES},
active_days AS (
  SELECT DISTINCT s.DayID FROM stages s JOIN trips t ON s.TripID = t.TripID
  WHERE s.SurveyYear >= 2004 AND s.StageMode_B04ID IN (1, 2)
),
dates AS (
  SELECT d.IndividualID, CAST(d.DiaryDate AS DATE) AS day, MAX(CASE WHEN x.DayID IS NULL THEN 0 ELSE 1 END) AS active
  FROM diary_days d LEFT JOIN active_days x ON d.DayID = x.DayID
  WHERE d.DiaryDate IS NOT NULL AND d.IndividualID IN (SELECT IndividualID FROM activity) GROUP BY ALL
),
stretches AS (
  SELECT a.IndividualID, a.day AS first, b.day AS last, COUNT(*) AS length
  FROM dates a JOIN dates b ON a.IndividualID = b.IndividualID AND b.day >= a.day
  JOIN dates c ON c.IndividualID = a.IndividualID AND c.day BETWEEN a.day AND b.day
  GROUP BY ALL HAVING MAX(c.active) = 0 AND COUNT(*) = date_diff('day', a.day, b.day) + 1
),
best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY IndividualID ORDER BY length DESC, first) AS place FROM stretches
),
totals AS (SELECT IndividualID, COUNT(*) AS days, SUM(active) AS active_days FROM dates GROUP BY IndividualID)
SELECT a.IndividualID, CAST(COALESCE(t.days, 0) AS INTEGER) AS days, CAST(COALESCE(t.active_days, 0) AS INTEGER) AS active_days,
       CAST(COALESCE(b.length, 0) AS INTEGER) AS longest_spell, b.first AS spell_start, b.last AS spell_end
FROM activity a LEFT JOIN totals t USING (IndividualID) LEFT JOIN (SELECT * FROM best WHERE place = 1) b USING (IndividualID)"""
