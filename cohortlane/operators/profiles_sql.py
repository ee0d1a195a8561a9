"""Reference SQL (DuckDB dialect) for the database profiles and the rule combinations.

Covered days and days at risk are listed one by one and counted, where the DataFrame code adds up stretches.
"""

from __future__ import annotations

from cohortlane.operators.cohorts_sql import NEW_USER_CTES, _with

REFILL_GAP_PROFILE_SQL = _with("""
, refills AS (SELECT person_id, class_id, gap, s, max(e) AS e FROM class_rx GROUP BY ALL),
gaps AS (
  SELECT r.class_id, r.person_id, r.gap,
         r.s - (SELECT max(p.e) FROM refills p
                WHERE p.person_id = r.person_id AND p.class_id = r.class_id AND p.s < r.s) AS days
  FROM refills r
)
SELECT class_id, count(*) AS gap_count, count(DISTINCT person_id) AS person_count, min(days) AS gap_min,
       quantile_cont(days, 0.1) AS gap_p10, quantile_cont(days, 0.25) AS gap_p25, median(days) AS gap_median,
       quantile_cont(days, 0.75) AS gap_p75, quantile_cont(days, 0.9) AS gap_p90, quantile_cont(days, 0.95) AS gap_p95,
       quantile_cont(days, 0.99) AS gap_p99, max(days) AS gap_max, avg(days) AS gap_mean, any_value(gap) AS era_gap_days,
       avg(CASE WHEN days <= gap THEN 1.0 ELSE 0 END) AS bridged_share
FROM gaps WHERE days IS NOT NULL GROUP BY class_id""")

FIRST_YEAR_ADHERENCE_SQL = _with("""
, starts AS (SELECT person_id, class_id, min(start_date) AS index_date FROM qual GROUP BY ALL),
covered AS (
  SELECT DISTINCT person_id, class_id,
         CAST(unnest(generate_series(start_date, start_date + CAST(least(days_supply * days_per_unit, 400) AS INTEGER) - 1,
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM qual
)
SELECT s.person_id, s.class_id, s.index_date, CAST(count(*) AS INTEGER) AS covered_days, count(*) / 365.0 AS adherence
FROM starts s JOIN covered c ON c.person_id = s.person_id AND c.class_id = s.class_id
 AND c.day BETWEEN s.index_date AND s.index_date + 364
WHERE EXISTS (SELECT 1 FROM periods p WHERE p.person_id = s.person_id
                AND p.ps <= s.index_date - 365 AND p.pe >= s.index_date + 364)
GROUP BY ALL""")

FRACTURE_INCIDENCE_RATES_SQL = _with("""
, outcomes(outcome_id, codeset_id) AS (VALUES (443, 2), (984, 3), (985, 4), (986, 5), (987, 6)),
first_days AS (
  SELECT o.outcome_id, c.person_id, min(c.condition_start_date) AS fracture
  FROM condition_occurrence c JOIN codesets m ON m.concept_id = c.condition_concept_id
  JOIN outcomes o ON o.codeset_id = m.codeset_id GROUP BY ALL
),
days AS (
  SELECT DISTINCT person_id, CAST(unnest(generate_series(ps + 365, pe, INTERVAL 1 DAY)) AS DATE) AS day FROM periods
)
SELECT CAST(o.outcome_id AS BIGINT) AS outcome_id, CAST(year(day) AS INTEGER) AS calendar_year, p.gender_concept_id,
       CAST(10 * ((year(day) - p.year_of_birth) // 10) AS INTEGER) AS age_group,
       count(DISTINCT p.person_id) AS persons, count(*) AS person_days,
       count(*) FILTER (WHERE day = f.fracture) AS fractures,
       1000 * count(*) FILTER (WHERE day = f.fracture) / (count(*) / 365.25) AS rate
FROM days d JOIN person p ON p.person_id = d.person_id AND p.year_of_birth IS NOT NULL
CROSS JOIN outcomes o
LEFT JOIN first_days f ON f.person_id = d.person_id AND f.outcome_id = o.outcome_id
WHERE f.fracture IS NULL OR d.day <= f.fracture
GROUP BY ALL""")

INCLUSION_RULE_COMBINATIONS_SQL = _with(NEW_USER_CTES + """
, best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_definition_id, person_id
      ORDER BY bit_count(inclusion_mask) DESC, inclusion_mask, index_date, drug_exposure_id) AS rn FROM nu_scored)
  WHERE rn = 1
),
events AS (SELECT cohort_definition_id AS cid, 0 AS mode, inclusion_mask AS m FROM nu_scored
           UNION ALL SELECT cohort_definition_id, 1, inclusion_mask FROM best),
wanted AS (SELECT CAST(cid AS BIGINT) AS cid, mode, CAST(rule_mask AS INTEGER) AS rule_mask
           FROM (VALUES (965), (966), (967), (968)) c(cid), (VALUES (0), (1)) m(mode), range(8) r(rule_mask))
SELECT w.cid AS cohort_definition_id, w.mode, w.rule_mask,
       count(*) FILTER (WHERE e.m = w.rule_mask) AS exact_count,
       count(*) FILTER (WHERE e.m & w.rule_mask = w.rule_mask) AS at_least_count
FROM wanted w LEFT JOIN events e ON e.cid = w.cid AND e.mode = w.mode GROUP BY ALL""")
