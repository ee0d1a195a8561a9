"""Reference SQL (DuckDB dialect) for the estimation inputs: settings, grid, study population,
attrition, date ranges, follow-up and Kaplan-Meier curves."""

from __future__ import annotations

from cohortlane.operators.cohorts_sql import FRACTURE_CTES, NEW_USER_CTES, _with

ESTIMATION_CTES = NEW_USER_CTES + FRACTURE_CTES + """,
settings AS (
  SELECT target_cohort_id, comparator_cohort_id,
         list_filter(o, lambda x, i: list_position(o, x) = i) AS outcome_ids,
         list_filter(e, lambda x, i: list_position(e, x) = i) AS excluded_concept_ids,
         list_filter(n, lambda x, i: list_position(n, x) = i) AS included_concept_ids
  FROM (
    SELECT target_cohort_id, comparator_cohort_id,
           [CAST(trim(x) AS BIGINT) FOR x IN string_split(coalesce(outcome_cohort_ids, ''), ';')
            IF trim(x) <> ''] AS o,
           [CAST(trim(x) AS BIGINT) FOR x IN string_split(coalesce(excluded_covariate_concept_ids, ''), ';')
            IF trim(x) <> ''] AS e,
           [CAST(trim(x) AS BIGINT) FOR x IN string_split(coalesce(included_covariate_concept_ids, ''), ';')
            IF trim(x) <> ''] AS n
    FROM comparison)
),
catalog AS (
  SELECT target_cohort_id, comparator_cohort_id, outcome_concept_id AS outcome_id,
         min(trim(outcome_name)) AS outcome_name, 1.0 AS true_effect_size
  FROM negative_control GROUP BY 1, 2, 3
),
interest AS (
  SELECT DISTINCT target_cohort_id, comparator_cohort_id, unnest(outcome_ids) AS outcome_id FROM settings
),
grid AS (
  SELECT 1 AS analysis_id, i.target_cohort_id, i.comparator_cohort_id, i.outcome_id, TRUE AS outcome_of_interest,
         CAST(NULL AS DOUBLE) AS true_effect_size
  FROM interest i
  UNION ALL
  SELECT 1, c.target_cohort_id, c.comparator_cohort_id, c.outcome_id, FALSE, 1.0 FROM catalog c
  WHERE (c.target_cohort_id, c.comparator_cohort_id) IN (SELECT target_cohort_id, comparator_cohort_id FROM settings)
    AND (c.target_cohort_id, c.comparator_cohort_id, c.outcome_id) NOT IN
        (SELECT target_cohort_id, comparator_cohort_id, outcome_id FROM interest)
),
arms AS (
  SELECT s.target_cohort_id, s.comparator_cohort_id, n.subject_id, 1 AS treatment,
         n.cohort_start_date AS idx, n.cohort_end_date AS e
  FROM settings s JOIN new_users n ON n.cohort_definition_id = s.target_cohort_id
  UNION ALL
  SELECT s.target_cohort_id, s.comparator_cohort_id, n.subject_id, 0, n.cohort_start_date, n.cohort_end_date
  FROM settings s JOIN new_users n ON n.cohort_definition_id = s.comparator_cohort_id
),
persons AS (
  SELECT a.* FROM arms a
  JOIN (SELECT target_cohort_id, comparator_cohort_id, subject_id FROM arms GROUP BY 1, 2, 3
        HAVING count(*) = 1) one USING (target_cohort_id, comparator_cohort_id, subject_id)
),
outcome_rows AS (
  SELECT cohort_definition_id AS outcome_id, subject_id, cohort_start_date AS d FROM fracture_outcomes
  UNION ALL
  SELECT cohort_definition_id, subject_id, cohort_start_date FROM nc_outcomes
),
candidate AS (
  SELECT g.target_cohort_id, g.comparator_cohort_id, g.outcome_id, p.subject_id, p.treatment, p.idx, p.e,
         count(o.d) FILTER (WHERE o.d < p.idx) AS prior_n,
         count(o.d) FILTER (WHERE o.d > p.idx AND o.d <= p.e) AS in_window,
         min(o.d) FILTER (WHERE o.d > p.idx AND o.d <= p.e) AS first_d
  FROM grid g
  JOIN persons p ON p.target_cohort_id = g.target_cohort_id AND p.comparator_cohort_id = g.comparator_cohort_id
  LEFT JOIN outcome_rows o ON o.outcome_id = g.outcome_id AND o.subject_id = p.subject_id
  GROUP BY 1, 2, 3, 4, 5, 6, 7
),
population AS (
  SELECT target_cohort_id, comparator_cohort_id, outcome_id, subject_id, CAST(treatment AS INTEGER) AS treatment,
         idx AS index_date, CAST(e - idx AS INTEGER) AS time_at_risk, CAST(in_window AS BIGINT) AS outcome_count,
         CAST(coalesce(first_d - idx, e - idx) AS INTEGER) AS survival_time
  FROM candidate WHERE prior_n = 0 AND e > idx
),
km_days AS (
  SELECT target_cohort_id, comparator_cohort_id, outcome_id, treatment, survival_time AS time,
         count(*) AS n, count(*) FILTER (WHERE outcome_count > 0) AS d
  FROM population GROUP BY 1, 2, 3, 4, 5
),
km_risk AS (
  SELECT *, sum(n) OVER (PARTITION BY target_cohort_id, comparator_cohort_id, outcome_id, treatment
                         ORDER BY time DESC) AS at_risk
  FROM km_days
),
km AS (
  SELECT target_cohort_id, comparator_cohort_id, outcome_id, treatment, time, at_risk, d,
         max(CASE WHEN d >= at_risk THEN 1 ELSE 0 END) OVER w AS zero,
         sum(CASE WHEN d < at_risk THEN ln(1 - d / at_risk) ELSE 0 END) OVER w AS log_s,
         sum(CASE WHEN d < at_risk THEN d / (at_risk * (at_risk - d)) END) OVER w AS v
  FROM km_risk WHERE d > 0
  WINDOW w AS (PARTITION BY target_cohort_id, comparator_cohort_id, outcome_id, treatment ORDER BY time
               ROWS UNBOUNDED PRECEDING)
)
"""

SETTINGS_INGEST_SQL = _with(ESTIMATION_CTES + "SELECT * FROM settings")

CONTROL_CATALOG_SQL = _with(ESTIMATION_CTES + "SELECT * FROM catalog")

COMPARISON_GRID_SQL = _with(ESTIMATION_CTES + """
SELECT g.*, s.excluded_concept_ids, s.included_concept_ids
FROM grid g JOIN settings s USING (target_cohort_id, comparator_cohort_id)""")

STUDY_POPULATION_SQL = _with(ESTIMATION_CTES + "SELECT * FROM population")

ATTRITION_TABLE_SQL = _with(ESTIMATION_CTES + """
, arm_keys AS (
  SELECT target_cohort_id, comparator_cohort_id, outcome_id, target_cohort_id AS exposure_id, 1 AS treatment FROM grid
  UNION ALL
  SELECT target_cohort_id, comparator_cohort_id, outcome_id, comparator_cohort_id, 0 FROM grid
),
counts AS (
  SELECT k.*,
    (SELECT count(*) FROM new_users n WHERE n.cohort_definition_id = k.exposure_id) AS s1,
    (SELECT count(*) FROM persons p WHERE p.target_cohort_id = k.target_cohort_id
       AND p.comparator_cohort_id = k.comparator_cohort_id AND p.treatment = k.treatment) AS s2,
    (SELECT count(*) FROM candidate c WHERE c.target_cohort_id = k.target_cohort_id
       AND c.comparator_cohort_id = k.comparator_cohort_id AND c.outcome_id = k.outcome_id
       AND c.treatment = k.treatment AND c.prior_n = 0) AS s3,
    (SELECT count(*) FROM population p WHERE p.target_cohort_id = k.target_cohort_id
       AND p.comparator_cohort_id = k.comparator_cohort_id AND p.outcome_id = k.outcome_id
       AND p.treatment = k.treatment) AS s4
  FROM arm_keys k
),
steps AS (
  SELECT target_cohort_id, comparator_cohort_id, outcome_id, exposure_id, 1 AS sequence_number,
         'New users' AS description, s1 AS n FROM counts
  UNION ALL SELECT target_cohort_id, comparator_cohort_id, outcome_id, exposure_id, 2, 'Not in both cohorts', s2 FROM counts
  UNION ALL SELECT target_cohort_id, comparator_cohort_id, outcome_id, exposure_id, 3, 'No prior outcome', s3 FROM counts
  UNION ALL SELECT target_cohort_id, comparator_cohort_id, outcome_id, exposure_id, 4, 'At least one day at risk', s4
  FROM counts
)
SELECT target_cohort_id, comparator_cohort_id, outcome_id, exposure_id, CAST(sequence_number AS INTEGER) AS sequence_number,
       description, CAST(CASE WHEN n > 0 AND n < 5 THEN -5 ELSE n END AS BIGINT) AS subjects
FROM steps""")

EXPOSURE_DATE_RANGES_SQL = _with(ESTIMATION_CTES + """
, r AS (
  SELECT target_cohort_id, comparator_cohort_id,
         min(idx) FILTER (WHERE treatment = 1) AS target_min_date, max(idx) FILTER (WHERE treatment = 1) AS target_max_date,
         min(idx) FILTER (WHERE treatment = 0) AS comparator_min_date,
         max(idx) FILTER (WHERE treatment = 0) AS comparator_max_date
  FROM persons GROUP BY 1, 2
)
SELECT *, least(target_min_date, comparator_min_date) AS comparison_min_date,
       least(target_max_date, comparator_max_date) AS comparison_max_date FROM r""")

FOLLOW_UP_DISTRIBUTION_SQL = _with(ESTIMATION_CTES + """
, q AS (
  SELECT target_cohort_id, comparator_cohort_id, outcome_id, treatment,
         quantile_cont(survival_time, [0.0, 0.10, 0.25, 0.50, 0.75, 0.90, 1.0]) AS v
  FROM population GROUP BY 1, 2, 3, 4
)
SELECT g.target_cohort_id, g.comparator_cohort_id, g.outcome_id,
       t.v[1] AS target_min_days, t.v[2] AS target_p10_days, t.v[3] AS target_p25_days,
       t.v[4] AS target_median_days, t.v[5] AS target_p75_days, t.v[6] AS target_p90_days, t.v[7] AS target_max_days,
       c.v[1] AS comparator_min_days, c.v[2] AS comparator_p10_days, c.v[3] AS comparator_p25_days,
       c.v[4] AS comparator_median_days, c.v[5] AS comparator_p75_days, c.v[6] AS comparator_p90_days,
       c.v[7] AS comparator_max_days
FROM grid g
LEFT JOIN q t ON t.target_cohort_id = g.target_cohort_id AND t.comparator_cohort_id = g.comparator_cohort_id
 AND t.outcome_id = g.outcome_id AND t.treatment = 1
LEFT JOIN q c ON c.target_cohort_id = g.target_cohort_id AND c.comparator_cohort_id = g.comparator_cohort_id
 AND c.outcome_id = g.outcome_id AND c.treatment = 0""")

KAPLAN_MEIER_CURVES_SQL = _with(ESTIMATION_CTES + """
SELECT target_cohort_id, comparator_cohort_id, outcome_id, CAST(treatment AS INTEGER) AS treatment,
       CAST(time AS INTEGER) AS time, CAST(at_risk AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS events,
       CASE WHEN zero = 1 THEN 0.0 ELSE exp(log_s) END AS survival,
       CASE WHEN zero = 0 AND v IS NOT NULL THEN exp(log_s) * exp(-1.959963984540054 * sqrt(v)) END AS lower,
       CASE WHEN zero = 0 AND v IS NOT NULL
            THEN least(1.0, exp(log_s) * exp(1.959963984540054 * sqrt(v))) END AS upper
FROM km""")


AVAILABLE_COMPARISONS_SQL = _with(ESTIMATION_CTES + """
SELECT target_cohort_id, comparator_cohort_id, CAST(max(len(outcome_ids)) AS INTEGER) AS outcomes_of_interest
FROM settings WHERE target_cohort_id = 966 OR comparator_cohort_id = 966 GROUP BY 1, 2""")
