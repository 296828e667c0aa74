"""Reference SQL (DuckDB dialect) for the trip context and the trip baseline."""

from diaryfuse.plans.cohort_sql import COHORT_CTES
from diaryfuse.plans.stages_sql import STAGE_TOTALS_CTES

TRIP_COLUMN_LIST = """SurveyYear, TripID, DayID, IndividualID, HouseholdID, PSUID, W5, W5xHH, TravDay,
  SeriesCall_B01ID, ShortWalkTrip_B01ID, NumStages, MainMode_B03ID, MainMode_B04ID, MainMode_B11ID,
  TripPurpose_B01ID, TripPurpose_B02ID, TripPurpose_B04ID, TripTotalTime, TripTravTime, TripDisIncSW,
  TripDisExSW, JJXSC, JOTXSC, JTTXSC, JD"""

CONTEXT_CTES = COHORT_CTES + """,
context AS (
  SELECT t.TripID, t.SurveyYear, t.DayID, t.IndividualID, t.HouseholdID, t.PSUID, t.W5, t.W5xHH,
         t.TravDay, t.SeriesCall_B01ID, t.ShortWalkTrip_B01ID, t.NumStages, t.MainMode_B03ID,
         t.MainMode_B04ID, t.MainMode_B11ID, t.TripPurpose_B01ID, t.TripPurpose_B02ID,
         t.TripPurpose_B04ID, t.TripTotalTime, t.TripTravTime, t.TripDisIncSW, t.TripDisExSW,
         t.JJXSC, t.JOTXSC, t.JTTXSC, t.JD,
         c.Age_B01ID, c.Sex_B01ID, c.CarAccess_B01ID, c.NSSec_B03ID, c.IndIncome2002_B02ID,
         c.EthGroupTS_B02ID, h.HHoldGOR_B02ID
  FROM trips_y t
  JOIN households_y h ON t.HouseholdID = h.HouseholdID
  JOIN cohort c ON t.IndividualID = c.IndividualID
),
england AS (SELECT * FROM context WHERE HHoldGOR_B02ID < 10),
cyclists AS (
  SELECT *, MAX(Cycled) OVER (PARTITION BY IndividualID) AS cyclist
  FROM (SELECT *, CASE WHEN MainMode_B03ID = 3 THEN 1 ELSE 0 END AS Cycled FROM england) AS flagged
),
copies AS (
  SELECT e.*, n.copy_no
  FROM cyclists e
  JOIN (SELECT CAST(unnest(range(0, 7)) AS INTEGER) AS copy_no) AS n
    ON n.copy_no = 0 OR e.MainMode_B03ID = 1
)
"""

BASELINE_CTES = CONTEXT_CTES + "," + STAGE_TOTALS_CTES + """,
labelled AS (
  SELECT *,
    CASE Sex_B01ID WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS Sex,
    CASE WHEN Age_B01ID < 16 THEN '16.59' WHEN Age_B01ID >= 16 THEN '60plus' END AS Age
  FROM copies
),
baseline AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY l.copy_no, l.TripID) AS BIGINT) AS TripID,
    l.TripID AS source_trip_id, l.copy_no, l.SurveyYear, l.DayID, l.IndividualID, l.HouseholdID,
    l.PSUID, l.W5, l.W5xHH, l.TravDay, l.SeriesCall_B01ID, l.ShortWalkTrip_B01ID, l.NumStages,
    l.MainMode_B03ID, l.MainMode_B04ID, l.MainMode_B11ID, l.TripPurpose_B04ID, l.TripTotalTime,
    l.TripTravTime, l.TripDisIncSW, l.TripDisExSW, l.JJXSC, l.JOTXSC, l.JTTXSC, l.JD,
    l.Age_B01ID, l.Sex_B01ID, l.CarAccess_B01ID, l.NSSec_B03ID, l.IndIncome2002_B02ID,
    l.EthGroupTS_B02ID, l.HHoldGOR_B02ID, 0 AS now_cycle, CAST(0 AS DOUBLE) AS Pcyc, l.Cycled,
    l.cyclist, l.Sex, l.Age, COALESCE(l.Age, 'NA') || COALESCE(l.Sex, 'NA') AS agesex,
    COALESCE(st.SumWStageDistance, 0) AS SumWStageDistance,
    COALESCE(st.SumWStageTime, 0) AS SumWStageTime,
    COALESCE(st.SumutilWStageDistance, 0) AS SumutilWStageDistance,
    COALESCE(st.SumutilWStageTime, 0) AS SumutilWStageTime,
    COALESCE(st.SumCStageDistance, 0) AS SumCStageDistance,
    COALESCE(st.SumCStageTime, 0) AS SumCStageTime
  FROM labelled l LEFT JOIN stage_totals st ON l.TripID = st.TripID
)
"""

TRIP_COLUMNS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips"

TRIP_CONTEXT_SQL = f"WITH {CONTEXT_CTES} SELECT * FROM context"

CYCLIST_FLAGS_SQL = f"WITH {CONTEXT_CTES} SELECT TripID, IndividualID, Cycled, cyclist FROM cyclists"

RENUMBERED_TRIPS_SQL = f"""WITH {CONTEXT_CTES}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY copy_no, TripID) AS BIGINT) AS TripID, TripID AS source_trip_id, copy_no
FROM copies"""

TRIP_BASELINE_SQL = f"WITH {BASELINE_CTES} SELECT * FROM baseline"

ORDERED_TRIPS_SQL = f"""WITH {CONTEXT_CTES}
SELECT TripID, IndividualID, HHoldGOR_B02ID FROM england ORDER BY TripID, HHoldGOR_B02ID"""

SHORT_WALKS_SQL = "SELECT TripID, IndividualID FROM trips WHERE MainMode_B03ID = 1"

REPLICATED_SHORT_WALKS_SQL = """
SELECT t.TripID, n.copy_no, t.MainMode_B03ID
FROM trips t JOIN (SELECT CAST(unnest(range(0, 7)) AS INTEGER) AS copy_no) AS n
  ON n.copy_no = 0 OR t.MainMode_B03ID = 1"""

SCENARIO_COLUMNS_SQL = "SELECT TripID, 0 AS now_cycle, CAST(0 AS DOUBLE) AS Pcyc FROM trips"

CYCLED_FLAGS_SQL = "SELECT TripID, CASE WHEN MainMode_B03ID = 3 THEN 1 ELSE 0 END AS Cycled FROM trips"

AGE_GROUP_LABELS_SQL = """
SELECT IndividualID, CASE WHEN Age_B01ID < 16 THEN '16.59' WHEN Age_B01ID >= 16 THEN '60plus' END AS Age
FROM individuals"""

SEX_LABELS_SQL = """
SELECT IndividualID, CASE Sex_B01ID WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS Sex FROM individuals"""

AGE_SEX_LABELS_SQL = """
SELECT IndividualID,
  COALESCE(CASE WHEN Age_B01ID < 16 THEN '16.59' WHEN Age_B01ID >= 16 THEN '60plus' END, 'NA')
  || COALESCE(CASE Sex_B01ID WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END, 'NA') AS agesex
FROM individuals"""
