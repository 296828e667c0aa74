"""Reference SQL (DuckDB dialect) for the stage extract and per-trip totals."""

from diaryfuse.plans.cohort_sql import COHORT_CTES

STAGE_EXTRACT_CTE = """
stage_extract AS (
  SELECT SurveyYear, StageID, TripID, DayID, IndividualID, HouseholdID, PSUID, VehicleID,
         StageShortWalk_B01ID, IndTicketID, PersNo, TravDay, JourSeq, StageMode_B03ID,
         StageMode_B04ID, StageMode_B11ID, StageSeq,
         CASE WHEN regexp_full_match(trim(StageDistance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(StageDistance) AS DOUBLE) END AS StageDistance,
         StageDistance_B01ID,
         CASE WHEN regexp_full_match(trim(StageTime), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(StageTime) AS INTEGER) END AS StageTime,
         StageTime_B01ID, StageMain_B01ID, W5, W5xHH, SSXSC, STTXSC, SD
  FROM (SELECT DISTINCT * FROM stages) AS delivered
)
"""

TRIP_STAGES_CTES = STAGE_EXTRACT_CTE + """,
trip_stages AS (
  SELECT s.StageID, s.TripID, s.IndividualID, s.StageMode_B04ID, s.StageDistance, s.StageTime,
         t.TripPurpose_B01ID
  FROM stage_extract s JOIN trips t ON s.TripID = t.TripID
  WHERE s.SurveyYear >= 2004
)
"""

# Six per-trip totals; distances are summed as exact decimals.
STAGE_TOTALS_CTES = TRIP_STAGES_CTES + """,
stage_totals AS (
  SELECT TripID,
    CAST(SUM(CASE WHEN StageMode_B04ID = 1 THEN CAST(StageDistance AS DECIMAL(38,9)) END) AS DOUBLE) AS SumWStageDistance,
    CAST(SUM(CASE WHEN StageMode_B04ID = 1 THEN StageTime END) AS BIGINT) AS SumWStageTime,
    CAST(SUM(CASE WHEN StageMode_B04ID = 1 AND StageTime > 10 AND TripPurpose_B01ID <> 17
                  THEN CAST(StageDistance AS DECIMAL(38,9)) END) AS DOUBLE) AS SumutilWStageDistance,
    CAST(SUM(CASE WHEN StageMode_B04ID = 1 AND StageTime > 10 AND TripPurpose_B01ID <> 17
                  THEN StageTime END) AS BIGINT) AS SumutilWStageTime,
    CAST(SUM(CASE WHEN StageMode_B04ID = 2 THEN CAST(StageDistance AS DECIMAL(38,9)) END) AS DOUBLE) AS SumCStageDistance,
    CAST(SUM(CASE WHEN StageMode_B04ID = 2 THEN StageTime END) AS BIGINT) AS SumCStageTime
  FROM trip_stages GROUP BY TripID
)
"""

STAGE_EXTRACT_SQL = f"WITH {STAGE_EXTRACT_CTE} SELECT * FROM stage_extract"

TRIP_STAGES_SQL = f"WITH {TRIP_STAGES_CTES} SELECT * FROM trip_stages"

WALK_STAGES_SQL = f"WITH {TRIP_STAGES_CTES} SELECT * FROM trip_stages WHERE StageMode_B04ID = 1"

UTILITY_WALK_STAGES_SQL = f"""WITH {TRIP_STAGES_CTES}
SELECT * FROM trip_stages WHERE StageMode_B04ID = 1 AND StageTime > 10 AND TripPurpose_B01ID <> 17"""

CYCLE_STAGES_SQL = f"""WITH {TRIP_STAGES_CTES}
SELECT StageID, TripID, IndividualID, StageMode_B04ID, StageDistance, StageTime
FROM trip_stages WHERE StageMode_B04ID = 2"""

WALK_TOTALS_SQL = f"""WITH {TRIP_STAGES_CTES}
SELECT TripID, CAST(SUM(CAST(StageDistance AS DECIMAL(38,9))) AS DOUBLE) AS SumWStageDistance,
       CAST(SUM(StageTime) AS BIGINT) AS SumWStageTime
FROM trip_stages WHERE StageMode_B04ID = 1 GROUP BY TripID"""

UTILITY_WALK_TOTALS_SQL = f"""WITH {TRIP_STAGES_CTES}
SELECT TripID, CAST(SUM(CAST(StageDistance AS DECIMAL(38,9))) AS DOUBLE) AS SumutilWStageDistance,
       CAST(SUM(StageTime) AS BIGINT) AS SumutilWStageTime
FROM trip_stages WHERE StageMode_B04ID = 1 AND StageTime > 10 AND TripPurpose_B01ID <> 17 GROUP BY TripID"""

CYCLE_TOTALS_SQL = f"""WITH {TRIP_STAGES_CTES}
SELECT TripID, CAST(SUM(CAST(StageDistance AS DECIMAL(38,9))) AS DOUBLE) AS SumCStageDistance,
       CAST(SUM(StageTime) AS BIGINT) AS SumCStageTime
FROM trip_stages WHERE StageMode_B04ID = 2 GROUP BY TripID"""

STAGE_TOTALS_SQL = f"WITH {STAGE_TOTALS_CTES} SELECT * FROM stage_totals"

# Every trip from 2004 with its six totals, 0 where it has none.
FILLED_STAGE_TOTALS_SQL = f"""WITH {COHORT_CTES}, {STAGE_TOTALS_CTES}
SELECT t.TripID,
       COALESCE(st.SumWStageDistance, 0) AS SumWStageDistance,
       COALESCE(st.SumWStageTime, 0) AS SumWStageTime,
       COALESCE(st.SumutilWStageDistance, 0) AS SumutilWStageDistance,
       COALESCE(st.SumutilWStageTime, 0) AS SumutilWStageTime,
       COALESCE(st.SumCStageDistance, 0) AS SumCStageDistance,
       COALESCE(st.SumCStageTime, 0) AS SumCStageTime
FROM trips_y t LEFT JOIN stage_totals st ON t.TripID = st.TripID"""

ORPHAN_STAGE_COUNTS_SQL = f"""WITH {STAGE_EXTRACT_CTE}
SELECT SurveyYear, COUNT(*) AS orphan_stages, COUNT(DISTINCT TripID) AS orphan_trips
FROM stage_extract s WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.TripID = s.TripID)
GROUP BY SurveyYear"""

TRIP_STAGE_COUNT_MISMATCHES_SQL = f"""WITH {STAGE_EXTRACT_CTE},
found AS (SELECT TripID, COUNT(DISTINCT StageSeq) AS found FROM stage_extract GROUP BY TripID)
SELECT t.TripID, t.NumStages, CAST(COALESCE(f.found, 0) AS BIGINT) AS found
FROM trips t LEFT JOIN found f ON t.TripID = f.TripID
WHERE t.NumStages IS NULL OR COALESCE(f.found, 0) <> t.NumStages"""

ORDERED_WALK_STAGES_SQL = f"""WITH {TRIP_STAGES_CTES}
SELECT StageID, TripID, StageDistance, StageTime FROM trip_stages WHERE StageMode_B04ID = 1 ORDER BY TripID"""
