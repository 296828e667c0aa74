"""Reference SQL (DuckDB dialect) for the deterministic parts of the fusion.

Which donor a recipient draws is random, so only candidate sets, coverage,
cell sizes and output sizes have reference queries.
"""

from diaryfuse.plans.donors_sql import DONOR_CTE
from diaryfuse.plans.persons_sql import ACTIVITY_CTES

TIER_ONE_ON = """a.Age_B01ID = d.ageband AND a.Sex_B01ID = d.male AND a.HHoldGOR_B02ID = d.region
  AND a.EthGroupTS_B02ID = d.nonwhite AND a.bin_WalkTime_h = d.bin_dur_walk10_all_wk
  AND a.BicycleFreq_B01ID = d.bin_days_cycle_all_wk"""

TIER_TWO_ON = """a.Age_B01ID = d.ageband AND a.Sex_B01ID = d.male AND a.HHoldGOR_B02ID = d.region
  AND a.bin_WalkTime_h = d.bin_dur_walk10_all_wk"""

FUSION_CTES = ACTIVITY_CTES + "," + DONOR_CTE + f""",
tier1_left AS (
  SELECT a.* FROM activity a
  WHERE NOT EXISTS (SELECT 1 FROM donors d WHERE d.weightla_truepop > 0 AND {TIER_ONE_ON})
),
tier2_left AS (
  SELECT a.* FROM tier1_left a
  WHERE NOT EXISTS (SELECT 1 FROM donors d WHERE d.weightla_truepop > 0 AND {TIER_TWO_ON})
)
"""

TIER_ONE_PAIRS_SQL = f"""WITH {FUSION_CTES}
SELECT a.IndividualID, d.id, d.weightla_truepop FROM activity a JOIN donors d ON {TIER_ONE_ON}"""

UNMATCHED_AFTER_TIER_ONE_SQL = f"WITH {FUSION_CTES} SELECT IndividualID FROM tier1_left"

FALLBACK_PAIRS_SQL = f"""WITH {FUSION_CTES}
SELECT a.IndividualID, d.id, d.weightla_truepop FROM tier1_left a JOIN donors d ON {TIER_TWO_ON}"""

DONATED_VALUES_OF_PAIRS_SQL = f"""WITH {FUSION_CTES}
SELECT d.id, d.weightla_truepop, d.mets_sport_wk, CAST(d.dur_walk10_healthrec_wk AS DOUBLE) / 2 AS walkAPS,
       d.dur_cycle_rec_wk AS cycleAPS, a.IndividualID, a.Age_B01ID, a.Sex_B01ID, a.HHoldGOR_B02ID,
       a.EthGroupTS_B02ID, a.WalkTime, a.CycleTime
FROM activity a JOIN donors d ON {TIER_ONE_ON}"""

MATCH_COVERAGE_SQL = f"""WITH {FUSION_CTES}
SELECT 1 AS tier, (SELECT COUNT(*) FROM activity) AS recipients, (SELECT COUNT(*) FROM tier1_left) AS unmatched
UNION ALL
SELECT 2, (SELECT COUNT(*) FROM activity), (SELECT COUNT(*) FROM tier2_left)"""

FUSION_CELL_SIZES_SQL = f"""WITH {FUSION_CTES},
r AS (
  SELECT Age_B01ID, Sex_B01ID, HHoldGOR_B02ID, EthGroupTS_B02ID, bin_WalkTime_h, BicycleFreq_B01ID,
         COUNT(*) AS recipients
  FROM activity
  WHERE Age_B01ID IS NOT NULL AND Sex_B01ID IS NOT NULL AND HHoldGOR_B02ID IS NOT NULL
    AND EthGroupTS_B02ID IS NOT NULL AND bin_WalkTime_h IS NOT NULL AND BicycleFreq_B01ID IS NOT NULL
  GROUP BY ALL
),
dn AS (
  SELECT ageband AS Age_B01ID, male AS Sex_B01ID, region AS HHoldGOR_B02ID, nonwhite AS EthGroupTS_B02ID,
         bin_dur_walk10_all_wk AS bin_WalkTime_h, bin_days_cycle_all_wk AS BicycleFreq_B01ID,
         COUNT(*) AS donors, SUM(CAST(weightla_truepop AS DECIMAL(38,9))) AS w
  FROM donors
  WHERE weightla_truepop > 0 AND ageband IS NOT NULL AND male IS NOT NULL AND region IS NOT NULL
    AND nonwhite IS NOT NULL AND bin_dur_walk10_all_wk IS NOT NULL AND bin_days_cycle_all_wk IS NOT NULL
  GROUP BY ALL
)
SELECT COALESCE(r.Age_B01ID, dn.Age_B01ID) AS Age_B01ID, COALESCE(r.Sex_B01ID, dn.Sex_B01ID) AS Sex_B01ID,
       COALESCE(r.HHoldGOR_B02ID, dn.HHoldGOR_B02ID) AS HHoldGOR_B02ID,
       COALESCE(r.EthGroupTS_B02ID, dn.EthGroupTS_B02ID) AS EthGroupTS_B02ID,
       COALESCE(r.bin_WalkTime_h, dn.bin_WalkTime_h) AS bin_WalkTime_h,
       COALESCE(r.BicycleFreq_B01ID, dn.BicycleFreq_B01ID) AS BicycleFreq_B01ID,
       CAST(COALESCE(r.recipients, 0) AS BIGINT) AS recipients, CAST(COALESCE(dn.donors, 0) AS BIGINT) AS donors,
       COALESCE(CAST(dn.w AS DOUBLE), 0) AS donor_weight
FROM r FULL OUTER JOIN dn
  ON r.Age_B01ID = dn.Age_B01ID AND r.Sex_B01ID = dn.Sex_B01ID AND r.HHoldGOR_B02ID = dn.HHoldGOR_B02ID
 AND r.EthGroupTS_B02ID = dn.EthGroupTS_B02ID AND r.bin_WalkTime_h = dn.bin_WalkTime_h
 AND r.BicycleFreq_B01ID = dn.BicycleFreq_B01ID"""

# Sizes of the four tables the build writes (the fused table holds every matched recipient).
BUILD_TABLE_COUNTS_SQL = f"""WITH {FUSION_CTES}
SELECT 'trip_baseline' AS table_name, (SELECT COUNT(*) FROM baseline) AS row_count
UNION ALL SELECT 'person_activity', (SELECT COUNT(*) FROM activity)
UNION ALL SELECT 'persons_without_trips', (SELECT COUNT(*) FROM activity_all WHERE NOT has_trips)
UNION ALL SELECT 'fused_persons', (SELECT COUNT(*) FROM activity) - (SELECT COUNT(*) FROM tier2_left)"""

_SAME_FOUR_KEYS = """r.ageband = d.ageband AND r.male = d.male AND r.region = d.region
  AND r.bin_dur_walk10_all_wk = d.bin_dur_walk10_all_wk"""

HOLDOUT_BY_TIER_SQL = f"""WITH {DONOR_CTE},
people AS (
  SELECT row_number() OVER () AS rid, *, dur_walk10_healthrec_wk / 2 AS walkAPS, dur_cycle_rec_wk AS cycleAPS FROM donors
),
pairs AS (
  SELECT r.rid, d.rid AS did, d.weightla_truepop AS w, COALESCE(r.nonwhite = d.nonwhite
         AND r.bin_days_cycle_all_wk = d.bin_days_cycle_all_wk, FALSE) AS six_keys
  FROM people r JOIN people d ON {_SAME_FOUR_KEYS} AND r.id <> d.id AND d.weightla_truepop > 0
),
tiers AS (
  SELECT rid, CASE WHEN bool_or(six_keys) THEN 1 ELSE 2 END AS match_tier,
         SUM(w) AS all_four, SUM(w) FILTER (WHERE six_keys) AS all_six
  FROM pairs GROUP BY rid
),
long AS (
  SELECT rid, unnest(['walkAPS', 'cycleAPS', 'mets_sport_wk']) AS value,
         unnest([walkAPS, cycleAPS, mets_sport_wk]) AS y FROM people
),
compared AS (
  SELECT t.match_tier, r.value, r.y AS own, d.y AS given, p.w / t.all_four AS four,
         CASE WHEN t.match_tier = 2 THEN p.w / t.all_four WHEN p.six_keys THEN p.w / t.all_six END AS p
  FROM pairs p JOIN tiers t USING (rid) JOIN long r USING (rid) JOIN long d ON d.rid = p.did AND d.value = r.value
  WHERE r.y IS NOT NULL AND d.y IS NOT NULL
),
means AS (
  SELECT match_tier, value, SUM(p * own) / SUM(p) AS own_mean, SUM(p * given) / SUM(p) AS donated_mean,
         SUM(p * abs(given - own)) / SUM(p) AS mean_abs_error, SUM(four * abs(given - own)) / SUM(four) AS four_key_abs_error,
         max(own) FILTER (WHERE p > 0) > min(own) FILTER (WHERE p > 0)
           AND max(given) FILTER (WHERE p > 0) > min(given) FILTER (WHERE p > 0) AS varies
  FROM compared GROUP BY match_tier, value
),
correlations AS (
  SELECT match_tier, value, SUM(p * (own - own_mean) * (given - donated_mean))
         / SQRT(SUM(p * (own - own_mean) ** 2) * SUM(p * (given - donated_mean) ** 2)) AS corr
  FROM compared JOIN means USING (match_tier, value) WHERE varies GROUP BY match_tier, value
)
SELECT k.match_tier, k.value, (SELECT COUNT(*) FROM tiers t WHERE t.match_tier = k.match_tier) AS respondents,
       own_mean, donated_mean, mean_abs_error, corr, four_key_abs_error
FROM (SELECT unnest([1, 1, 1, 2, 2, 2]) AS match_tier,
             unnest(['walkAPS', 'cycleAPS', 'mets_sport_wk', 'walkAPS', 'cycleAPS', 'mets_sport_wk']) AS value) k
LEFT JOIN means USING (match_tier, value) LEFT JOIN correlations USING (match_tier, value)"""

ACTIVE_ENOUGH_SHARE_SQL = f"""WITH {FUSION_CTES},
possible AS (
  SELECT a.IndividualID, d.weightla_truepop AS weight, d.dur_walk10_healthrec_wk / 2 + d.dur_cycle_rec_wk AS recreation
  FROM activity a JOIN donors d ON d.weightla_truepop > 0 AND {TIER_ONE_ON}
  UNION ALL
  SELECT a.IndividualID, d.weightla_truepop, d.dur_walk10_healthrec_wk / 2 + d.dur_cycle_rec_wk
  FROM tier1_left a JOIN donors d ON d.weightla_truepop > 0 AND {TIER_TWO_ON}
),
chances AS (
  SELECT a.IndividualID, a.HHoldGOR_B02ID, i.W2, (a.WalkTime + a.CycleTime) / 60.0::DOUBLE AS travel,
         CASE WHEN a.Age_B01ID < 16 THEN '16.59' WHEN a.Age_B01ID >= 16 THEN '60plus' ELSE 'NA' END
           || CASE a.Sex_B01ID WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'NA' END AS agesex,
         SUM(CASE WHEN (a.WalkTime + a.CycleTime) / 60.0::DOUBLE + p.recreation >= 2.5 - 1e-9 THEN p.weight ELSE 0 END) / SUM(p.weight) AS chance
  FROM activity a JOIN possible p USING (IndividualID) JOIN individuals i USING (IndividualID)
  WHERE i.W2 > 0 AND NOT isnan(i.W2) AND p.recreation IS NOT NULL AND NOT isnan(p.recreation)
  GROUP BY ALL
)
SELECT HHoldGOR_B02ID, agesex, COUNT(*) AS people, SUM(W2 * chance) / SUM(W2) AS active_share,
       SUM(CASE WHEN travel >= 2.5 - 1e-9 THEN W2 ELSE 0 END) / SUM(W2) AS travel_share
FROM chances GROUP BY HHoldGOR_B02ID, agesex"""
