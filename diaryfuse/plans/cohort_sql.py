"""Reference SQL (DuckDB dialect) for the cohort filters, over views named as the input tables.

The fragments are common table expressions shared by the other reference queries.
"""

COHORT_CTES = """
cohort AS (
  SELECT IndividualID, HouseholdID, SurveyYear, W1, Age_B01ID, Sex_B01ID, CarAccess_B01ID,
         BicycleFreq_B01ID, WalkFreq_B01ID, Cycle12_B01ID, NSSec_B03ID, IndIncome2002_B02ID,
         EthGroupTS_B02ID
  FROM individuals
  WHERE SurveyYear >= 2004 AND Age_B01ID BETWEEN 8 AND 20 AND W1 = 1
),
households_y AS (SELECT * FROM households WHERE SurveyYear >= 2004),
trips_y AS (SELECT * FROM trips WHERE SurveyYear >= 2004)
"""

COHORT_PEOPLE_SQL = f"WITH {COHORT_CTES} SELECT * FROM cohort"

DIARY_DAYS_FROM_2004_SQL = "SELECT * FROM diary_days WHERE SurveyYear >= 2004"

DIARY_ADULTS_SQL = "SELECT * FROM individuals WHERE Age_B01ID BETWEEN 8 AND 20 AND W1 = 1"

ENGLISH_HOUSEHOLDS_SQL = "SELECT * FROM households WHERE HHoldGOR_B02ID < 10"
