"""Reference SQL (DuckDB dialect) for utilization and baseline-characterization queries."""

from __future__ import annotations

from cohortlane.operators.cohorts_sql import FRACTURE_CTES, NEW_USER_CTES, _with

FEATURE_CTES = NEW_USER_CTES + """,
ledger AS (
  SELECT k.ledger_cohort_id AS cohort_definition_id, q.person_id AS subject_id, q.drug_exposure_id,
         q.start_date AS cohort_start_date, d.drug_exposure_end_date AS cohort_end_date, q.days_supply,
         q.days_per_unit AS duration
  FROM qual q JOIN drug_class k USING (class_id) JOIN cur d USING (drug_exposure_id)
),
demo AS (
  SELECT person_id,
         CASE gender_concept_id WHEN 8532 THEN 'F' WHEN 8507 THEN 'M' ELSE 'U' END AS gender,
         make_date(year_of_birth, coalesce(month_of_birth, 7),
                   least(CASE WHEN day_of_birth IS NULL OR day_of_birth = 0 THEN 15 ELSE day_of_birth END,
                         day(last_day(make_date(year_of_birth, coalesce(month_of_birth, 7), 1)))))
           AS birth_date
  FROM person p
  WHERE year_of_birth IS NOT NULL
    AND person_id IN (SELECT subject_id FROM ledger)
    AND EXISTS (SELECT 1 FROM periods o WHERE o.person_id = p.person_id
                  AND o.ps <= DATE '2012-01-01' AND o.pe >= DATE '2021-12-31')
),
enriched AS (
  SELECT l.cohort_definition_id, l.subject_id, l.drug_exposure_id, d.gender, l.cohort_start_date,
         l.cohort_end_date, date_trunc('month', l.cohort_start_date)::DATE AS start_month,
         date_trunc('month', l.cohort_end_date)::DATE AS end_month,
         CAST(year(l.cohort_start_date) - year(d.birth_date)
              - CASE WHEN month(l.cohort_start_date) * 100 + day(l.cohort_start_date)
                          < month(d.birth_date) * 100 + day(d.birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age,
         l.days_supply, l.duration
  FROM ledger l JOIN demo d ON d.person_id = l.subject_id
),
excluded_listed AS (
  SELECT DISTINCT CAST(trim(x) AS BIGINT) AS concept_id
  FROM (SELECT unnest(string_split(excluded_covariate_concept_ids, ';')) AS x FROM comparison)
  WHERE trim(x) <> ''
),
excluded AS (
  SELECT concept_id FROM excluded_listed
  UNION
  SELECT ca.descendant_concept_id FROM concept_ancestor ca JOIN excluded_listed e
    ON ca.ancestor_concept_id = e.concept_id
),
baseline AS (
  SELECT n.cohort_definition_id, n.subject_id, c.covariate_id
  FROM new_users n JOIN person p ON p.person_id = n.subject_id,
  LATERAL (SELECT unnest([
      CASE WHEN p.gender_concept_id > 0 THEN p.gender_concept_id * 1000 + 1 END,
      CASE WHEN p.year_of_birth IS NOT NULL
           THEN CAST(floor((year(n.cohort_start_date) - p.year_of_birth) / 5) AS BIGINT) * 1000 + 3 END,
      CASE WHEN p.race_concept_id > 0 THEN p.race_concept_id * 1000 + 4 END,
      CASE WHEN p.ethnicity_concept_id > 0 THEN p.ethnicity_concept_id * 1000 + 5 END]) AS covariate_id) c
  WHERE c.covariate_id IS NOT NULL
  UNION
  SELECT n.cohort_definition_id, n.subject_id, ca.ancestor_concept_id * 1000 + 210
  FROM new_users n
  JOIN condition_occurrence co ON co.person_id = n.subject_id
   AND co.condition_start_date BETWEEN n.cohort_start_date - 365 AND n.cohort_start_date
  JOIN concept_ancestor ca ON ca.descendant_concept_id = co.condition_concept_id
  WHERE ca.ancestor_concept_id NOT IN (SELECT concept_id FROM excluded)
  UNION
  SELECT n.cohort_definition_id, n.subject_id, ca.ancestor_concept_id * 1000 + 410
  FROM new_users n
  JOIN cur d ON d.person_id = n.subject_id
   AND d.drug_exposure_start_date BETWEEN n.cohort_start_date - 365 AND n.cohort_start_date
  JOIN concept_ancestor ca ON ca.descendant_concept_id = d.drug_concept_id
  WHERE ca.ancestor_concept_id NOT IN (SELECT concept_id FROM excluded)
)
"""

TREATED_DEMOGRAPHICS_SQL = _with(FEATURE_CTES + "SELECT * FROM demo")

ENRICHED_PRESCRIPTIONS_SQL = _with(FEATURE_CTES + "SELECT * FROM enriched")

MONTHLY_UTILIZATION_SQL = _with(FEATURE_CTES + """
, months AS (SELECT CAST(unnest(range(DATE '2012-01-01', DATE '2022-01-01', INTERVAL 1 MONTH)) AS DATE) AS cal_month),
ids AS (SELECT DISTINCT ledger_cohort_id AS cohort_definition_id FROM drug_class)
SELECT i.cohort_definition_id, m.cal_month,
       CAST(count(e.drug_exposure_id) AS BIGINT) AS prescriptions,
       CAST(count(DISTINCT e.subject_id) AS BIGINT) AS persons,
       CAST(coalesce(sum(e.cohort_end_date - e.cohort_start_date + 1), 0) AS BIGINT) AS period_sum
FROM ids i CROSS JOIN months m
LEFT JOIN enriched e ON e.cohort_definition_id = i.cohort_definition_id AND e.start_month = m.cal_month
GROUP BY 1, 2""")

POPULATION_FUNNEL_SQL = _with(FEATURE_CTES + """
, first_dx AS (SELECT person_id, min(d) AS f FROM dx GROUP BY person_id),
p AS (SELECT p.person_id, p.gender_concept_id = 8532 AS female, f.f, p.year_of_birth
      FROM person p LEFT JOIN first_dx f USING (person_id))
SELECT 1 AS step, 'all' AS description, CAST(count(*) AS BIGINT) AS person_count FROM p
UNION ALL SELECT 2, 'female', count(*) FROM p WHERE female
UNION ALL SELECT 3, 'diagnosed', count(*) FROM p WHERE female AND f IS NOT NULL
UNION ALL SELECT 4, 'aged_50_plus', count(*) FROM p WHERE female AND f IS NOT NULL
  AND year(f) - year_of_birth >= 50""")

FRACTURE_HISTORY_COVARIATES_SQL = _with(FEATURE_CTES + """
, groups AS (SELECT codeset_id - 30 AS g, concept_id FROM codesets WHERE codeset_id BETWEEN 31 AND 49),
hits AS (
  SELECT n.cohort_definition_id, n.subject_id, g.g, n.cohort_start_date - co.condition_start_date AS back
  FROM new_users n
  JOIN condition_occurrence co ON co.person_id = n.subject_id
  JOIN groups g ON g.concept_id = co.condition_concept_id
  WHERE co.condition_start_date < n.cohort_start_date
)
SELECT DISTINCT cohort_definition_id, subject_id, CAST(100000000 + 1000 * g + 800 AS BIGINT) AS covariate_id,
       1.0 AS covariate_value FROM hits WHERE back <= 365
UNION
SELECT DISTINCT cohort_definition_id, subject_id, CAST(100000000 + 1000 * g + 801 AS BIGINT), 1.0
FROM hits WHERE back <= 30""")

LONG_TERM_DRUG_USE_COVARIATE_SQL = _with(FEATURE_CTES + """
, rx AS (
  SELECT person_id, drug_exposure_start_date AS s,
         CASE WHEN drug_exposure_end_date IS NOT NULL AND drug_exposure_end_date >= drug_exposure_start_date
                THEN drug_exposure_end_date
              WHEN days_supply > 0 THEN drug_exposure_start_date + days_supply
              ELSE drug_exposure_start_date + 1 END AS e
  FROM cur WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 50)
)
SELECT n.cohort_definition_id, n.subject_id, CAST(max(rx.e) - min(rx.s) AS INTEGER) AS span_days
FROM new_users n JOIN rx ON rx.person_id = n.subject_id
 AND rx.s < n.cohort_start_date AND rx.e >= n.cohort_start_date - 365
GROUP BY 1, 2 HAVING max(rx.e) - min(rx.s) >= 90""")

PRIOR_CONDITIONS_SQL = _with(FEATURE_CTES + """
, roots AS (
  SELECT concept_id FROM concept c WHERE domain_id = 'Condition'
    AND NOT EXISTS (SELECT 1 FROM concept_ancestor a WHERE a.descendant_concept_id = c.concept_id
                      AND a.ancestor_concept_id <> a.descendant_concept_id)
),
deep AS (
  SELECT DISTINCT a.descendant_concept_id AS concept_id FROM concept_ancestor a
  JOIN roots r ON r.concept_id = a.ancestor_concept_id WHERE a.min_levels_of_separation > 2
)
SELECT t.subject_id, co.condition_concept_id AS concept_id, c.concept_name,
       min(co.condition_start_date) AS first_date
FROM target t
JOIN condition_occurrence co ON co.person_id = t.subject_id
 AND co.condition_start_date BETWEEN t.cohort_start_date - 365 AND t.cohort_start_date - 1
JOIN deep ON deep.concept_id = co.condition_concept_id
LEFT JOIN concept c ON c.concept_id = co.condition_concept_id
GROUP BY 1, 2, 3""")

BASELINE_COVARIATES_SQL = _with(FEATURE_CTES + """
SELECT cohort_definition_id, subject_id, CAST(covariate_id AS BIGINT) AS covariate_id, 1.0 AS covariate_value
FROM baseline""")

COVARIATE_PREVALENCE_SQL = _with(FEATURE_CTES + """
, sizes AS (SELECT cohort_definition_id, count(DISTINCT subject_id) AS n FROM new_users GROUP BY 1)
SELECT b.cohort_definition_id, CAST(b.covariate_id AS BIGINT) AS covariate_id,
       CAST(count(*) AS BIGINT) AS sum_value, count(*) / any_value(s.n) AS average_value
FROM baseline b JOIN sizes s USING (cohort_definition_id) GROUP BY 1, 2""")


COHORT_TABLE_CTES = FEATURE_CTES + FRACTURE_CTES + """,
all_cohorts AS (
  SELECT * FROM target
  UNION ALL
  SELECT CAST(2 + year(cohort_start_date) - 2012 AS BIGINT), subject_id, cohort_start_date, cohort_end_date
  FROM target
  UNION ALL SELECT * FROM treatment_eras
  UNION ALL SELECT * FROM new_users
  UNION ALL SELECT * FROM fracture_outcomes
  UNION ALL SELECT * FROM nc_outcomes
),
counted AS (
  SELECT cohort_definition_id, subject_id FROM all_cohorts
  UNION ALL SELECT cohort_definition_id, subject_id FROM ledger
),
names AS (
  SELECT class_id AS cohort_definition_id, class_name AS cohort_name FROM drug_class
  UNION ALL
  SELECT outcome_concept_id, min(trim(outcome_name)) FROM negative_control GROUP BY 1
),
counts AS (
  SELECT c.cohort_definition_id, CAST(count(*) AS BIGINT) AS cohort_entries,
         CAST(count(DISTINCT c.subject_id) AS BIGINT) AS cohort_subjects, any_value(n.cohort_name) AS cohort_name
  FROM counted c LEFT JOIN names n USING (cohort_definition_id) GROUP BY 1
)
"""

COHORT_GENERATION_SQL = _with(COHORT_TABLE_CTES + "SELECT * FROM all_cohorts")

COHORT_COUNTS_SQL = _with(COHORT_TABLE_CTES + "SELECT * FROM counts")

SMALL_CELL_SUPPRESSION_SQL = _with(COHORT_TABLE_CTES + """
SELECT cohort_definition_id,
       CASE WHEN cohort_entries > 0 AND cohort_entries < 5 THEN -5 ELSE cohort_entries END AS cohort_entries,
       CASE WHEN cohort_subjects > 0 AND cohort_subjects < 5 THEN -5 ELSE cohort_subjects END AS cohort_subjects
FROM counts""")
