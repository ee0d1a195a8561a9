"""Reference SQL (DuckDB dialect) for therapy lines, episodes and persistence summaries.

Lines are written case by case as a union of the line rules; the last
prescription of an episode is found by its rank rather than by a struct
maximum.
"""

from __future__ import annotations

from cohortlane.operators.cohorts_sql import _with
from cohortlane.operators.pathways_sql import PATHWAY_CTES

THERAPY_CTES = PATHWAY_CTES + """,
seq AS (
  SELECT person_id,
         max(CASE WHEN ordinal = 1 THEN combo_mask END) AS m1, max(CASE WHEN ordinal = 1 THEN step_start END) AS d1,
         max(CASE WHEN ordinal = 2 THEN combo_mask END) AS m2, max(CASE WHEN ordinal = 2 THEN step_start END) AS d2,
         max(CASE WHEN ordinal = 3 THEN combo_mask END) AS m3, max(CASE WHEN ordinal = 3 THEN step_start END) AS d3
  FROM steps WHERE target_cohort_id = 1 GROUP BY person_id
),
spec AS (
  SELECT person_id, 0 AS line, 0 AS kind, m1 AS mask, d1 AS start, CAST(NULL AS DATE) AS fixed_end FROM seq
  UNION ALL
  SELECT person_id, 1, CASE WHEN m2 IS NULL THEN 1 WHEN bit_count(m2) >= 2 THEN 3 ELSE 2 END, m1, d1,
         CASE WHEN m2 IS NOT NULL AND bit_count(m2) = 1 THEN d2 END FROM seq
  UNION ALL
  SELECT person_id, 2, CASE WHEN m3 IS NULL THEN 1 WHEN bit_count(m3) >= 2 THEN 3 ELSE 2 END, m2, d2,
         CASE WHEN m3 IS NOT NULL AND bit_count(m3) = 1 THEN d3 END FROM seq WHERE m2 IS NOT NULL
  UNION ALL
  SELECT person_id, 3, 1, m3, d3, NULL FROM seq WHERE m3 IS NOT NULL AND bit_count(m2) >= 2
),
lines AS (
  SELECT s.person_id, CAST(s.line AS INTEGER) AS line, CAST(s.kind AS INTEGER) AS kind,
         e.cohort_definition_id AS class_id, s.start AS line_start,
         coalesce(s.fixed_end, e.cohort_end_date) AS line_end,
         (SELECT max(pe) FROM periods p WHERE p.person_id = s.person_id AND p.ps <= s.start
            AND s.start <= p.pe) AS last_visit_date
  FROM spec s
  JOIN treatment_eras e ON e.subject_id = s.person_id AND e.cohort_start_date = s.start
  JOIN drug_class k ON k.class_id = e.cohort_definition_id
  WHERE (s.mask >> k.pathway_bit) & 1 = 1
),
line_rx AS (
  SELECT l.*, q.drug_exposure_id, q.drug_concept_id, q.start_date AS drug_exposure_date, q.days_supply,
         CAST(q.days_supply * q.days_per_unit AS INTEGER) AS coverage,
         CAST(row_number() OVER (PARTITION BY l.person_id, l.line, l.class_id
              ORDER BY q.start_date DESC, q.days_supply * q.days_per_unit DESC, q.drug_concept_id DESC,
                       q.drug_exposure_id DESC) AS INTEGER) AS p_rank
  FROM lines l JOIN qual q ON q.person_id = l.person_id AND q.class_id = l.class_id
  WHERE q.start_date >= l.line_start
    AND (l.kind NOT IN (2, 3) OR (l.kind = 2 AND q.start_date < l.line_end)
         OR (l.kind = 3 AND q.start_date <= l.line_end))
),
ordered AS (
  SELECT *,
         lead(drug_exposure_date) OVER (PARTITION BY person_id, line, class_id ORDER BY p_rank DESC) AS nxt,
         sum(days_supply) OVER (PARTITION BY person_id, line, class_id ORDER BY p_rank DESC
                                ROWS UNBOUNDED PRECEDING) AS cum
  FROM line_rx
),
last_pick AS (
  SELECT person_id, line, class_id,
         CASE WHEN class_id IN (1001, 1002) THEN 1
              ELSE coalesce(max(CASE WHEN nxt - drug_exposure_date > 365 THEN p_rank END), 1) END AS last_rank
  FROM ordered GROUP BY person_id, line, class_id
),
episodes AS (
  SELECT o.person_id, o.line, o.kind, o.class_id, o.line_start,
         o.drug_exposure_date AS last_drug_exposure_date,
         o.drug_exposure_date + o.coverage AS treatment_end_date,
         CAST((o.drug_exposure_date + o.coverage) - o.line_start AS INTEGER) AS treatment_duration,
         CAST(o.last_visit_date - (o.drug_exposure_date + o.coverage) AS INTEGER) AS treatment_discontinue,
         CAST(o.cum AS BIGINT) AS supply_sum
  FROM ordered o JOIN last_pick k USING (person_id, line, class_id) WHERE o.p_rank = k.last_rank
),
eligible AS (SELECT * FROM episodes WHERE line = 1 AND DATE '2021-12-31' - line_start >= 365),
stops AS (
  SELECT person_id, class_id, 1 AS stop_type, treatment_end_date,
         treatment_end_date + treatment_discontinue AS observation_end,
         CASE WHEN class_id IN (1001, 1002) THEN 365 ELSE 180 END AS grace_days
  FROM eligible
  WHERE class_id IN (1001, 1002, 1004) AND kind = 1
    AND treatment_discontinue > CASE WHEN class_id IN (1001, 1002) THEN 365 ELSE 180 END
  UNION ALL
  SELECT a.person_id, a.class_id, 2, a.treatment_end_date, b.s2,
         CASE WHEN a.class_id IN (1001, 1002) THEN 365 ELSE 180 END
  FROM episodes a
  JOIN (SELECT person_id, min(line_start) AS s2 FROM episodes WHERE line = 2 GROUP BY person_id) b
    ON b.person_id = a.person_id
  WHERE a.line = 1 AND a.class_id IN (1001, 1002, 1004)
    AND b.s2 - a.treatment_end_date > CASE WHEN a.class_id IN (1001, 1002) THEN 365 ELSE 180 END
)
"""

THERAPY_LINES_SQL = _with(THERAPY_CTES + "SELECT * FROM lines")

LINE_PRESCRIPTIONS_SQL = _with(THERAPY_CTES + "SELECT * FROM line_rx")

TREATMENT_EPISODES_SQL = _with(THERAPY_CTES + "SELECT * FROM episodes")

OVERALL_TREATMENT_DURATION_SQL = _with(THERAPY_CTES + """
, d AS (SELECT person_id, (drug_exposure_date + coverage) - line_start AS duration
        FROM line_rx WHERE line = 0 AND p_rank = 1)
SELECT 0 AS line, CAST(count(DISTINCT person_id) AS BIGINT) AS person_count,
       quantile_cont(duration, 0.5) AS duration_median, quantile_cont(duration, 0.25) AS duration_q1,
       quantile_cont(duration, 0.75) AS duration_q3, avg(duration) AS duration_mean,
       stddev_samp(duration) AS duration_sd
FROM d""")

PERSISTENCE_SUMMARY_SQL = _with(THERAPY_CTES + """
, strata AS (
  SELECT *, 'all' AS stratum FROM eligible
  UNION ALL
  SELECT *, CASE WHEN treatment_duration < 340 THEN 'under' ELSE 'over' END FROM eligible
  UNION ALL
  SELECT *, CASE WHEN treatment_duration < 340 THEN 'under_drop' ELSE 'over_drop' END FROM eligible
  WHERE kind = 1 AND treatment_discontinue > CASE WHEN class_id IN (1001, 1002) THEN 365 ELSE 180 END
)
SELECT class_id, stratum, CAST(count(DISTINCT person_id) AS BIGINT) AS person_count,
       quantile_cont(treatment_duration, 0.5) AS duration_median,
       quantile_cont(treatment_duration, 0.25) AS duration_q1,
       quantile_cont(treatment_duration, 0.75) AS duration_q3,
       avg(treatment_duration) AS duration_mean, stddev_samp(treatment_duration) AS duration_sd,
       quantile_cont(supply_sum, 0.5) AS supply_median, quantile_cont(supply_sum, 0.25) AS supply_q1,
       quantile_cont(supply_sum, 0.75) AS supply_q3, avg(supply_sum) AS supply_mean,
       stddev_samp(supply_sum) AS supply_sd
FROM strata GROUP BY class_id, stratum""")

PERSISTENT_STARTS_BY_MONTH_SQL = _with(THERAPY_CTES + """
SELECT date_trunc('month', line_start)::DATE AS start_month, class_id,
       CAST(count(DISTINCT person_id) AS BIGINT) AS person_count
FROM eligible WHERE treatment_duration >= 340 GROUP BY ALL""")

SWITCH_GAPS_SQL = _with(THERAPY_CTES + """
, pairs AS (
  SELECT a.class_id, CAST(a.line AS VARCHAR) || '_to_' || CAST(a.line + 1 AS VARCHAR) AS transition,
         b.line_start - a.treatment_end_date AS gap
  FROM episodes a
  JOIN episodes b ON b.person_id = a.person_id AND b.line = a.line + 1 AND b.class_id <> a.class_id
  WHERE a.line IN (1, 2) AND a.kind <> 1
)
SELECT transition, class_id, CAST(count(*) AS BIGINT) AS pair_count,
       quantile_cont(gap, 0.5) AS gap_median, quantile_cont(gap, 0.25) AS gap_q1,
       quantile_cont(gap, 0.75) AS gap_q3, avg(gap) AS gap_mean, stddev_samp(gap) AS gap_sd,
       CAST(count(*) FILTER (WHERE gap > CASE WHEN class_id IN (1001, 1002) THEN 365 ELSE 180 END)
            AS BIGINT) AS over_grace_count
FROM pairs GROUP BY transition, class_id""")

DISCONTINUATIONS_SQL = _with(THERAPY_CTES + """
SELECT person_id, class_id, CAST(stop_type AS INTEGER) AS stop_type, treatment_end_date, observation_end,
       CAST(grace_days AS INTEGER) AS grace_days FROM stops""")

FRACTURE_AFTER_DISCONTINUATION_SQL = _with(THERAPY_CTES + """
, first_fx AS (
  SELECT person_id, min(condition_start_date) AS f FROM condition_occurrence
  WHERE condition_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 51) GROUP BY person_id
),
b AS (
  SELECT s.person_id, CASE WHEN s.class_id = 1004 THEN 'dmab' ELSE 'bp' END AS "group",
         CAST(s.stop_type AS INTEGER) AS stop_type, f.f - s.treatment_end_date AS days, s.grace_days
  FROM stops s JOIN first_fx f USING (person_id)
)
SELECT "group", stop_type,
       CAST(CASE WHEN days < 0 THEN 0 WHEN days < grace_days THEN 1 WHEN days < grace_days + 90 THEN 2 ELSE 3 END
            AS INTEGER) AS bucket,
       CAST(count(DISTINCT person_id) AS BIGINT) AS person_count, quantile_cont(days, 0.5) AS days_median,
       avg(days) AS days_mean, stddev_samp(days) AS days_sd
FROM b GROUP BY 1, 2, 3""")
