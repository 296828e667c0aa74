"""Reference SQL (DuckDB dialect) for the weighted trip rates and the mode shares by trip length."""

_PEOPLE_AND_TRIPS = """
people AS (
  SELECT i.IndividualID, i.W2, h.HHoldGOR_B02ID
  FROM individuals i JOIN households h ON i.HouseholdID = h.HouseholdID
  WHERE i.SurveyYear >= 2004 AND i.Age_B01ID BETWEEN 8 AND 20 AND i.W1 = 1
    AND h.SurveyYear >= 2004 AND h.HHoldGOR_B02ID < 10
),
one_trip AS (
  SELECT DISTINCT ON (TripID) TripID, IndividualID, MainMode_B03ID, W5, JJXSC, JD, TripDisIncSW__EXTRA__
  FROM trips WHERE SurveyYear >= 2004
  ORDER BY TripID, IndividualID NULLS FIRST, MainMode_B03ID NULLS FIRST, W5 NULLS FIRST, JJXSC NULLS FIRST, JD NULLS FIRST,
           TripDisIncSW NULLS FIRST__EXTRA_ORDER__
),
diarist_trips AS (
  SELECT t.*, p.HHoldGOR_B02ID FROM one_trip t JOIN people p ON t.IndividualID = p.IndividualID
)"""

def _people_and_trips(extra: str = "") -> str:
    order = "".join(f", {c.strip()} NULLS FIRST" for c in extra.split(",") if c.strip())
    return _PEOPLE_AND_TRIPS.replace("__EXTRA_ORDER__", order).replace("__EXTRA__", extra)


def _trip_rates_sql(by: str, extra: str = "") -> str:
    return f"""
WITH {_people_and_trips(extra)},
trip_counts AS (
  SELECT HHoldGOR_B02ID, {by}, COUNT(*) AS trips,
         SUM(CAST(W5 AS DECIMAL(18,9)) * CAST(JJXSC AS DECIMAL(18,9))) AS wt,
         SUM(CAST(W5 AS DECIMAL(18,9)) * CAST(JD AS DECIMAL(18,9))) AS wm
  FROM diarist_trips
  GROUP BY HHoldGOR_B02ID, {by}
),
person_counts AS (
  SELECT HHoldGOR_B02ID, COUNT(*) AS people, SUM(CAST(W2 AS DECIMAL(18,9))) AS wp
  FROM people GROUP BY HHoldGOR_B02ID
)
SELECT t.HHoldGOR_B02ID, t.{by}, t.trips, CAST(t.wt AS DOUBLE) AS weighted_trips,
       CAST(t.wm AS DOUBLE) AS weighted_miles, p.people, CAST(p.wp AS DOUBLE) AS weighted_people,
       CAST(t.wt AS DOUBLE) / NULLIF(CAST(p.wp AS DOUBLE), 0) AS trips_per_person_week,
       CAST(t.wm AS DOUBLE) / NULLIF(CAST(p.wp AS DOUBLE), 0) AS miles_per_person_week
FROM trip_counts t JOIN person_counts p ON t.HHoldGOR_B02ID = p.HHoldGOR_B02ID"""


TRIP_RATES_BY_MODE_SQL = _trip_rates_sql("MainMode_B03ID")

# Copies of a trip are ordered by the trip columns first, then by purpose.
TRIP_RATES_BY_PURPOSE_SQL = _trip_rates_sql("TripPurpose_B01ID", ", TripPurpose_B01ID")

MODE_SHARE_BY_DISTANCE_SQL = f"""
WITH {_people_and_trips()},
by_mode AS (
  SELECT CASE WHEN TripDisIncSW >= 0 AND TripDisIncSW < 1 THEN 1 WHEN TripDisIncSW >= 1 AND TripDisIncSW < 2 THEN 2
              WHEN TripDisIncSW >= 2 AND TripDisIncSW < 5 THEN 3 WHEN TripDisIncSW >= 5 AND TripDisIncSW < 10 THEN 4
              WHEN TripDisIncSW >= 10 AND TripDisIncSW < 25 THEN 5 WHEN TripDisIncSW >= 25 THEN 6 END AS distance_band,
         MainMode_B03ID, COUNT(*) AS trips, SUM(CAST(W5 AS DECIMAL(18,9)) * CAST(JJXSC AS DECIMAL(18,9))) AS wt
  FROM diarist_trips GROUP BY ALL
),
totals AS (SELECT distance_band, SUM(wt) AS bt FROM by_mode GROUP BY distance_band)
SELECT m.distance_band, m.MainMode_B03ID, m.trips, CAST(m.wt AS DOUBLE) AS weighted_trips,
       CAST(m.wt AS DOUBLE) / NULLIF(CAST(t.bt AS DOUBLE), 0) AS mode_share
FROM by_mode m JOIN totals t ON m.distance_band IS NOT DISTINCT FROM t.distance_band"""
