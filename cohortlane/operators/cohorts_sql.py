"""Reference SQL (DuckDB dialect) for the cohort queries.

Each constant states what one cohort query returns, over the CDM tables
registered as views under their own names.  The SQL is written from the
definitions, in a different formulation from the DataFrame code (eras by a
NOT EXISTS test instead of a running maximum, window counts by joins), and the
tests compare the two.
"""

from __future__ import annotations


def _eras(src: str, keys: str, gap: str) -> str:
    """Eras over ``src`` (keys, s, e, rid): a row opens an era when no earlier row of the key
    ends within ``gap`` days before its start; every row belongs to the latest opening row."""
    on = " AND ".join(f"y.{k} = x.{k}" for k in keys.split(", "))
    on_o = " AND ".join(f"o.{k} = x.{k}" for k in keys.split(", "))
    return f"""(
  SELECT {keys}, min(s) AS era_start, max(e) AS era_end, count(*) AS exposure_count
  FROM (
    SELECT x.*, (SELECT max(o.s) FROM {src}_open o WHERE {on_o} AND o.s <= x.s) AS era_id
    FROM {src} x
  ) GROUP BY {keys}, era_id
)"""


def _opening(src: str, keys: str, gap: str) -> str:
    on = " AND ".join(f"y.{k} = x.{k}" for k in keys.split(", "))
    return f"""(
  SELECT x.* FROM {src} x
  WHERE NOT EXISTS (
    SELECT 1 FROM {src} y WHERE {on}
      AND (y.s < x.s OR (y.s = x.s AND (y.e < x.e OR (y.e = x.e AND y.rid < x.rid))))
      AND y.e + ({gap}) >= x.s)
)"""


BASE_CTES = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY drug_exposure_id ORDER BY etl_loaded_at DESC) AS rn
    FROM drug_exposure) WHERE rn = 1
),
items AS (SELECT DISTINCT codeset_id, concept_id, is_excluded, include_descendants FROM concept_set_item),
expanded AS (
  SELECT i.codeset_id, i.concept_id, i.is_excluded FROM items i
  WHERE i.concept_id IN (SELECT concept_id FROM concept)
  UNION
  SELECT i.codeset_id, ca.descendant_concept_id, i.is_excluded FROM items i
  JOIN concept_ancestor ca ON ca.ancestor_concept_id = i.concept_id
  JOIN concept c ON c.concept_id = ca.descendant_concept_id
  WHERE i.include_descendants AND c.invalid_reason IS NULL
),
codesets AS (
  SELECT codeset_id, concept_id FROM expanded WHERE NOT is_excluded
  EXCEPT
  SELECT codeset_id, concept_id FROM expanded WHERE is_excluded
),
periods AS (
  SELECT person_id, observation_period_start_date AS ps, observation_period_end_date AS pe
  FROM observation_period WHERE observation_period_start_date <= observation_period_end_date
),
qual AS (
  SELECT d.drug_exposure_id, d.person_id, r.class_id, d.drug_concept_id,
         d.drug_exposure_start_date AS start_date,
         coalesce(d.drug_exposure_end_date, d.drug_exposure_start_date + 1) AS end_date,
         d.days_supply, r.days_per_unit
  FROM cur d JOIN drug_regimen r ON r.drug_concept_id = d.drug_concept_id
  WHERE d.days_supply >= r.min_days_supply
),
dx AS (
  SELECT c.condition_occurrence_id, c.person_id, c.condition_start_date AS d
  FROM condition_occurrence c
  WHERE c.condition_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 1)
),
incident AS (
  SELECT f.person_id, f.condition_occurrence_id, f.d AS diagnosis_date,
         CAST(year(f.d) - p.year_of_birth AS INTEGER) AS age
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY d, condition_occurrence_id) AS rn
        FROM dx) f
  JOIN person p ON p.person_id = f.person_id
  WHERE f.rn = 1 AND p.gender_concept_id = 8532 AND year(f.d) - p.year_of_birth >= 50
    AND f.d BETWEEN DATE '2012-01-01' AND DATE '2021-12-31'
),
target AS (
  SELECT CAST(1 AS BIGINT) AS cohort_definition_id, i.person_id AS subject_id,
         i.diagnosis_date AS cohort_start_date,
         (SELECT max(pe) FROM periods p WHERE p.person_id = i.person_id
            AND p.ps <= i.diagnosis_date AND i.diagnosis_date <= p.pe) AS cohort_end_date
  FROM incident i
  WHERE EXISTS (SELECT 1 FROM periods p WHERE p.person_id = i.person_id
                  AND p.ps <= i.diagnosis_date AND i.diagnosis_date <= p.pe)
),
entry_inside AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT q.drug_exposure_id, q.person_id, q.class_id, q.start_date,
           p.ps AS period_start, p.pe AS period_end,
           row_number() OVER (PARTITION BY q.drug_exposure_id ORDER BY p.pe DESC, p.ps) AS rn
    FROM qual q JOIN periods p ON p.person_id = q.person_id AND p.ps <= q.start_date AND q.start_date <= p.pe
  ) WHERE rn = 1
),
entry_events AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY person_id, class_id
                                    ORDER BY start_date, drug_exposure_id) AS INTEGER) AS ordinal
  FROM entry_inside
),
window_counts AS (
  SELECT e.drug_exposure_id, e.person_id, e.class_id, e.start_date, e.period_start, e.period_end,
         (SELECT count(*) FROM dx WHERE dx.person_id = e.person_id
            AND dx.d BETWEEN e.period_start AND e.start_date) AS diagnosis_count
  FROM entry_events e
),
class_rx AS (
  SELECT d.drug_exposure_id AS rid, d.person_id, k.class_id, k.era_gap_days AS gap,
         d.drug_exposure_start_date AS s,
         CASE WHEN d.drug_exposure_end_date IS NOT NULL
                   AND d.drug_exposure_end_date >= d.drug_exposure_start_date
                THEN d.drug_exposure_end_date
              WHEN d.days_supply > 0 THEN d.drug_exposure_start_date + d.days_supply
              ELSE d.drug_exposure_start_date + 1 END AS e
  FROM cur d JOIN drug_class k
    ON d.drug_concept_id IN (SELECT concept_id FROM codesets c WHERE c.codeset_id = k.codeset_id)
    OR d.drug_source_concept_id IN (SELECT concept_id FROM codesets c WHERE c.codeset_id = k.codeset_id)
),
class_rx_open AS """ + _opening("class_rx", "person_id, class_id", "y.gap") + """,
class_eras AS """ + _eras("class_rx", "person_id, class_id", "gap") + """,
exits AS (
  SELECT w.drug_exposure_id, w.person_id, w.class_id, w.start_date, r.era_end,
         CASE WHEN r.era_end IS NULL OR w.period_end < r.era_end THEN w.period_end ELSE r.era_end END
           AS exit_date
  FROM window_counts w
  LEFT JOIN class_eras r ON r.person_id = w.person_id AND r.class_id = w.class_id
       AND r.era_start <= w.start_date AND w.start_date <= r.era_end
  WHERE w.diagnosis_count >= 1
),
exit_rows AS (
  SELECT drug_exposure_id AS rid, class_id, person_id, start_date AS s, exit_date AS e FROM exits
),
exit_rows_open AS """ + _opening("exit_rows", "class_id, person_id", "0") + """,
treatment_eras AS (
  SELECT class_id AS cohort_definition_id, person_id AS subject_id,
         era_start AS cohort_start_date, era_end AS cohort_end_date
  FROM """ + _eras("exit_rows", "class_id, person_id", "0") + """
)
"""


def _with(body: str) -> str:
    return "WITH " + BASE_CTES.strip() + "\n" + body


DRUG_EXPOSURE_UPSERT_SQL = _with("SELECT * FROM cur")

CONCEPT_SET_RESOLUTION_SQL = _with("SELECT codeset_id, concept_id FROM codesets")

QUALIFYING_PRESCRIPTIONS_SQL = _with("SELECT * FROM qual")

PRESCRIPTION_LEDGER_SQL = _with("""
SELECT k.ledger_cohort_id AS cohort_definition_id, q.person_id AS subject_id, q.drug_exposure_id,
       q.drug_concept_id, q.start_date AS cohort_start_date, d.drug_exposure_end_date AS cohort_end_date,
       q.days_supply, q.days_per_unit AS duration
FROM qual q JOIN drug_class k USING (class_id) JOIN cur d USING (drug_exposure_id)""")

INCIDENT_DIAGNOSIS_SQL = _with("SELECT * FROM incident")

OSTEOPOROSIS_TARGET_COHORT_SQL = _with("SELECT * FROM target")

YEARLY_TARGET_COHORTS_SQL = _with("""
SELECT CAST(2 + year(cohort_start_date) - 2012 AS BIGINT) AS cohort_definition_id, subject_id,
       cohort_start_date, cohort_end_date FROM target""")

OBSERVED_ENTRY_EVENTS_SQL = _with("""
SELECT drug_exposure_id, person_id, class_id, start_date, period_start, period_end, ordinal
FROM entry_events""")

INDEX_WINDOW_EVENT_COUNTS_SQL = _with("""
SELECT drug_exposure_id, person_id, class_id, start_date, diagnosis_count FROM window_counts""")

DRUG_ERAS_SQL = _with("SELECT person_id, class_id, era_start, era_end, exposure_count FROM class_eras")

CONTINUOUS_EXPOSURE_EXIT_SQL = _with("SELECT * FROM exits")

TREATMENT_ERA_COHORTS_SQL = _with("SELECT * FROM treatment_eras")

NEGATIVE_CONTROL_OUTCOME_COHORTS_SQL = """
WITH roots AS (SELECT DISTINCT outcome_concept_id AS c FROM negative_control),
under AS (SELECT r.c, ca.descendant_concept_id AS d FROM roots r
          JOIN concept_ancestor ca ON ca.ancestor_concept_id = r.c)
SELECT u.c AS cohort_definition_id, co.person_id AS subject_id,
       co.condition_start_date AS cohort_start_date, co.condition_start_date AS cohort_end_date
FROM condition_occurrence co JOIN under u ON u.d = co.condition_concept_id
UNION ALL
SELECT u.c, po.person_id, po.procedure_date, po.procedure_date
FROM procedure_occurrence po JOIN under u ON u.d = po.procedure_concept_id
"""

FRACTURE_CTES = """
, spec(cohort_definition_id, codeset_id) AS (VALUES (443, 2), (984, 3), (985, 4), (986, 5), (987, 6)),
fx AS (
  SELECT CAST(s.cohort_definition_id AS BIGINT) AS cid, c.person_id, c.condition_occurrence_id AS rid,
         c.condition_start_date AS s,
         least(c.condition_start_date + 365,
               (SELECT max(pe) FROM periods p WHERE p.person_id = c.person_id
                  AND p.ps <= c.condition_start_date AND c.condition_start_date <= p.pe)) AS e
  FROM condition_occurrence c
  JOIN codesets m ON m.concept_id = c.condition_concept_id
  JOIN spec s ON s.codeset_id = m.codeset_id
  WHERE EXISTS (SELECT 1 FROM periods p WHERE p.person_id = c.person_id
                  AND p.ps <= c.condition_start_date AND c.condition_start_date <= p.pe)
),
fx_open AS """ + _opening("fx", "cid, person_id", "0") + """,
fracture_outcomes AS (
  SELECT cid AS cohort_definition_id, person_id AS subject_id, era_start AS cohort_start_date,
         era_end AS cohort_end_date
  FROM """ + _eras("fx", "cid, person_id", "0") + """
),
nc_roots AS (SELECT DISTINCT outcome_concept_id AS c FROM negative_control),
nc_under AS (SELECT r.c, ca.descendant_concept_id AS d FROM nc_roots r
             JOIN concept_ancestor ca ON ca.ancestor_concept_id = r.c),
nc_outcomes AS (
  SELECT u.c AS cohort_definition_id, co.person_id AS subject_id,
         co.condition_start_date AS cohort_start_date, co.condition_start_date AS cohort_end_date
  FROM condition_occurrence co JOIN nc_under u ON u.d = co.condition_concept_id
  UNION ALL
  SELECT u.c, po.person_id, po.procedure_date, po.procedure_date
  FROM procedure_occurrence po JOIN nc_under u ON u.d = po.procedure_concept_id
)
"""

FRACTURE_OUTCOME_COHORTS_SQL = _with(FRACTURE_CTES + "SELECT * FROM fracture_outcomes")

NEW_USER_CTES = """
, nu_spec(cid, class_id, other) AS (
  VALUES (967, 1004, 21), (968, 1001, 22), (968, 1002, 22), (966, 1001, 23), (965, 1002, 24)),
nu_cand AS (
  SELECT CAST(s.cid AS BIGINT) AS cohort_definition_id, e.person_id, e.drug_exposure_id,
         e.start_date AS index_date, e.period_start, e.period_end, s.other
  FROM entry_events e JOIN nu_spec s ON s.class_id = e.class_id
),
eligible_dx AS (
  SELECT dx.person_id, dx.d FROM dx JOIN person p ON p.person_id = dx.person_id
  WHERE p.gender_concept_id = 8532 AND year(dx.d) - p.year_of_birth >= 50
),
nu_scored AS (
  SELECT c.*, CAST(
      (CASE WHEN EXISTS (SELECT 1 FROM eligible_dx x WHERE x.person_id = c.person_id
                           AND x.d BETWEEN c.period_start AND c.index_date) THEN 1 ELSE 0 END)
    + (CASE WHEN NOT EXISTS (
         SELECT 1 FROM condition_occurrence f WHERE f.person_id = c.person_id
           AND f.condition_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 2)
           AND f.condition_start_date BETWEEN c.period_start AND c.index_date) THEN 2 ELSE 0 END)
    + (CASE WHEN NOT EXISTS (
         SELECT 1 FROM cur o WHERE o.person_id = c.person_id
           AND o.drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = c.other)
           AND o.drug_exposure_start_date BETWEEN c.period_start AND c.index_date) THEN 4 ELSE 0 END)
    AS INTEGER) AS inclusion_mask
  FROM nu_cand c
),
nu_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_definition_id, person_id
                                 ORDER BY index_date, drug_exposure_id) AS rn FROM nu_scored)
  WHERE rn = 1
),
nu_era_spec(cid, codeset_id, gap) AS (VALUES (967, 14, 210), (968, 17, 395), (966, 11, 395), (965, 12, 395)),
nu_rx AS (
  SELECT d.drug_exposure_id AS rid, d.person_id, CAST(k.cid AS BIGINT) AS cid, k.gap,
         d.drug_exposure_start_date AS s,
         CASE WHEN d.drug_exposure_end_date IS NOT NULL
                   AND d.drug_exposure_end_date >= d.drug_exposure_start_date
                THEN d.drug_exposure_end_date
              WHEN d.days_supply > 0 THEN d.drug_exposure_start_date + d.days_supply
              ELSE d.drug_exposure_start_date + 1 END AS e
  FROM cur d JOIN nu_era_spec k
    ON d.drug_concept_id IN (SELECT concept_id FROM codesets c WHERE c.codeset_id = k.codeset_id)
    OR d.drug_source_concept_id IN (SELECT concept_id FROM codesets c WHERE c.codeset_id = k.codeset_id)
),
nu_rx_open AS """ + _opening("nu_rx", "person_id, cid", "y.gap") + """,
nu_eras AS """ + _eras("nu_rx", "person_id, cid", "gap") + """,
new_users AS (
  SELECT m.cohort_definition_id, m.person_id AS subject_id, m.index_date AS cohort_start_date,
         CASE WHEN r.era_end IS NULL OR m.period_end < r.era_end THEN m.period_end ELSE r.era_end END
           AS cohort_end_date
  FROM nu_first m
  LEFT JOIN nu_eras r ON r.person_id = m.person_id AND r.cid = m.cohort_definition_id
       AND r.era_start <= m.index_date AND m.index_date <= r.era_end
  WHERE m.inclusion_mask = 7
)
"""

INCLUSION_RULE_MASKS_SQL = _with(NEW_USER_CTES + """
SELECT cohort_definition_id, person_id, drug_exposure_id, index_date, inclusion_mask FROM nu_first""")

NEW_USER_COHORTS_SQL = _with(NEW_USER_CTES + "SELECT * FROM new_users")

BEST_EVENT_PER_PERSON_SQL = _with(NEW_USER_CTES + """
SELECT cohort_definition_id, person_id, drug_exposure_id, index_date, inclusion_mask,
       CAST(bit_count(inclusion_mask) AS INTEGER) AS rules_passed
FROM (SELECT *, row_number() OVER (PARTITION BY cohort_definition_id, person_id
        ORDER BY bit_count(inclusion_mask) DESC, inclusion_mask, index_date, drug_exposure_id) AS rn
      FROM nu_scored) WHERE rn = 1""")

INCLUSION_RULE_STATISTICS_SQL = _with(NEW_USER_CTES + """
, rules(rule_id) AS (VALUES (0), (1), (2))
SELECT m.cohort_definition_id, CAST(r.rule_id AS INTEGER) AS rule_id,
       CAST(sum(CASE WHEN (m.inclusion_mask >> r.rule_id) & 1 = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pass_count,
       CAST(sum(CASE WHEN m.inclusion_mask = 7 - (1 << r.rule_id) THEN 1 ELSE 0 END) AS BIGINT) AS gain_count,
       CAST(count(*) AS BIGINT) AS base_count,
       CAST(sum(CASE WHEN m.inclusion_mask = 7 THEN 1 ELSE 0 END) AS BIGINT) AS final_count
FROM nu_first m, rules r GROUP BY ALL""")


CONCEPT_DESCENDANTS_SQL = """
SELECT DISTINCT ca.ancestor_concept_id AS root_concept_id, ca.descendant_concept_id,
       CAST(ca.min_levels_of_separation AS INTEGER) AS depth
FROM concept_ancestor ca
WHERE ca.min_levels_of_separation >= 1
  AND ca.ancestor_concept_id IN (SELECT concept_id FROM concept_set_item WHERE codeset_id BETWEEN 31 AND 49)
"""

COLLAPSE_COHORT_ROWS_SQL = _with("""
, led AS (
  SELECT d.drug_exposure_id AS rid, k.ledger_cohort_id AS cid, q.person_id, q.start_date AS s,
         coalesce(d.drug_exposure_end_date, q.start_date) AS e
  FROM qual q JOIN drug_class k USING (class_id) JOIN cur d USING (drug_exposure_id)
  WHERE coalesce(d.drug_exposure_end_date, q.start_date) >= q.start_date
),
led_open AS """ + _opening("led", "cid, person_id", "0") + """
SELECT cid AS cohort_definition_id, person_id AS subject_id, era_start AS cohort_start_date,
       era_end AS cohort_end_date
FROM """ + _eras("led", "cid, person_id", "0"))

CDM_INGEST_VALIDATION_SQL = """
WITH checked AS (
  SELECT 'person' AS table_name,
         CASE WHEN gender_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_concept'
              ELSE 'valid' END AS reason FROM person
  UNION ALL
  SELECT 'observation_period',
         CASE WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
              WHEN period_type_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_concept'
              WHEN observation_period_end_date < observation_period_start_date THEN 'end_before_start'
              ELSE 'valid' END FROM observation_period
  UNION ALL
  SELECT 'condition_occurrence',
         CASE WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
              WHEN condition_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_concept'
              WHEN condition_end_date IS NOT NULL AND condition_end_date < condition_start_date
                THEN 'end_before_start'
              ELSE 'valid' END FROM condition_occurrence
  UNION ALL
  SELECT 'drug_exposure',
         CASE WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
              WHEN drug_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_concept'
              WHEN drug_exposure_end_date IS NOT NULL AND drug_exposure_end_date < drug_exposure_start_date
                THEN 'end_before_start'
              ELSE 'valid' END FROM drug_exposure
  UNION ALL
  SELECT 'procedure_occurrence',
         CASE WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
              WHEN procedure_concept_id NOT IN (SELECT concept_id FROM concept) THEN 'unknown_concept'
              ELSE 'valid' END FROM procedure_occurrence
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS row_count FROM checked GROUP BY 1, 2
"""
