"""Study stages that write their result tables, and the single run entry point.

Each stage reads the shared stage results of a ``Study`` and writes its
tables under an output folder: work tables as Parquet partitioned by cohort or
target id (so a partial rebuild replaces only its own partitions), shareable
results as CSV with one header.  ``run_study`` chains the stages behind
switches, in the order cohorts, pathways, persistence, estimation, export.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.config import DEFAULT_STUDY, StudyConfig
from cohortlane.operators import cohorts as C
from cohortlane.operators import estimation as E
from cohortlane.operators import results as R
from cohortlane.operators import survival as S
from cohortlane.operators import therapy as T
from cohortlane.plans.study import Study
from cohortlane.sources.cdm import CatalogCdm
from cohortlane.sources.writers import (add_markers, read_markers, replace_partitions, write_csv,
                                        write_parquet)


def _join(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def cohort_ids(study: Study) -> list[int]:
    """Every cohort id the study defines (targets, classes, new users, outcomes, controls)."""
    cfg = study.cfg
    classes = [int(r[0]) for r in study.cdm.drug_class.select("class_id").collect()]
    controls = [int(r[0]) for r in study.cdm.negative_control.select("outcome_concept_id").distinct().collect()]
    return sorted({*cfg.target_cohort_ids, *classes, *cfg.new_user_ids,
                   *[c for c, _ in cfg.outcome_codesets], *controls})


def cohort_groups(study: Study, ids: Iterable[int]) -> list[tuple[DataFrame, list[int]]]:
    """The given cohorts by the stage result that holds them; groups without any are left out."""
    cfg, left = study.cfg, set(ids)
    groups = []
    for name, members in (("targets", cfg.target_cohort_ids), ("new_users", cfg.new_user_ids),
                          ("fracture_outcomes", [c for c, _ in cfg.outcome_codesets]),
                          ("treatment_eras", [int(r[0]) for r in study.cdm.drug_class.select("class_id").collect()])):
        own = sorted(left & set(members))
        left -= set(own)
        if own:
            groups.append((getattr(study, name).select(*C.COHORT_COLUMNS), own))
    if left:
        groups.append((study.negative_control_outcomes.select(*C.COHORT_COLUMNS), sorted(left)))
    return groups


def run_cohort_stage(study: Study, out: str, only: Iterable[int] | None = None,
                     resume: bool = True) -> dict:
    """Write the cohort table (partitioned by cohort id), the ledger and the counts CSV.

    With ``only`` just those cohorts are rebuilt.  Otherwise, with ``resume``, cohorts that an earlier,
    interrupted run finished are skipped: they are written and recorded group by group.
    """
    spark = study.spark
    table, markers = _join(out, "cohort"), _join(out, "_finished_cohorts")
    wanted = sorted(set(only) if only is not None else set(cohort_ids(study)))
    done = read_markers(spark, markers) if resume and only is None else set()
    todo = [i for i in wanted if i not in done]
    for cohorts, ids in cohort_groups(study, todo):
        replace_partitions(cohorts, table, "cohort_definition_id", ids)
        add_markers(spark, markers, ids)
    write_parquet(study.ledger, _join(out, "prescription_ledger"), ["cohort_definition_id"])
    write_csv(study.cohort_counts, _join(out, "cohort_counts"))
    return {"cohort": (table, "parquet"),
            "prescription_ledger": (_join(out, "prescription_ledger"), "parquet"),
            "cohort_counts": (_join(out, "cohort_counts"), "csv")}


def run_inclusion_stage(study: Study, out: str) -> dict:
    """Write how the new users' entry events fare under the inclusion rules, as CSV: all combinations of
    rules, the attrition by rule, and base and final counts."""
    per_rule, totals = C.rule_attrition(study.rule_combinations)
    tables = {"rule_combinations": study.rule_combinations, "rule_attrition": per_rule, "rule_totals": totals}
    for name, df in tables.items():
        write_csv(df, _join(out, name))
    return {name: (_join(out, name), "csv") for name in tables}


def run_dimension_stage(study: Study, out: str) -> dict:
    """Write the tables that results refer to by id, as CSV: covariates, their families, the analysis with
    its settings, and the database."""
    cfg, spark = study.cfg, study.spark
    settings = json.dumps({f.name: getattr(cfg, f.name) for f in fields(cfg)}, default=str, sort_keys=True)
    tables = {
        "covariate": study.covariate_dimensions,
        "covariate_family": spark.createDataFrame(sorted(R.COVARIATE_FAMILIES.items()),
                                                  "covariate_analysis_id int, covariate_analysis_name string"),
        "analysis": spark.createDataFrame(
            [(cfg.analysis_id, "Cox model on treatment, adjusted by propensity score stratum", settings)],
            "analysis_id int, description string, definition string"),
        "database": spark.createDataFrame(
            [(cfg.database_id, cfg.database_id, f"Patient records at {study.cdm.location}", 0)],
            "database_id string, database_name string, description string, is_meta_analysis int"),
    }
    for name, df in tables.items():
        write_csv(df, _join(out, name))
    return {name: (_join(out, name), "csv") for name in tables}


def run_main_results_stage(study: Study, out: str) -> dict:
    """Write the shareable main results as CSV, and by comparison for selective reads."""
    pair = ["target_cohort_id", "comparator_cohort_id"]
    write_csv(study.main, _join(out, "main_results"))
    write_parquet(study.main, _join(out, "main_results_by_comparison"), pair)
    return {"main_results": (_join(out, "main_results"), "csv"),
            "main_results_by_comparison": (_join(out, "main_results_by_comparison"), "parquet")}


def build_cohort_table(spark: SparkSession, source: str, results: str, table: str = "cohort",
                       cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Build all cohorts from the clinical tables of catalog schema ``source`` and write them to a table of
    schema ``results``, replacing its rows.  Returns size and range of start dates per cohort, as written."""
    name = f"{results}.{table}"
    study = Study(CatalogCdm(spark, source), cfg)
    study.cohorts.select(*C.COHORT_COLUMNS).write.mode("overwrite").saveAsTable(name)
    return spark.read.table(name).groupBy("cohort_definition_id").agg(
        F.count(F.lit(1)).alias("cohort_entries"), F.countDistinct("subject_id").alias("cohort_subjects"),
        F.min("cohort_start_date").alias("first_start"), F.max("cohort_start_date").alias("last_start"))


def run_pathway_stage(study: Study, out: str, targets: Iterable[int] | None = None) -> dict:
    """Write pathway steps and stats (partitioned by target), labelled and cleaned path CSVs and
    the line prescriptions of the main target."""
    ids = sorted(set(targets) if targets is not None else set(study.cfg.target_cohort_ids))
    paths = {
        "pathway_steps": _join(out, "pathway_steps"),
        "pathway_stats": _join(out, "pathway_stats"),
        "labelled_pathways": _join(out, "labelled_pathways"),
        "cleaned_pathways": _join(out, "cleaned_pathways"),
        "line_prescriptions": _join(out, "line_prescriptions"),
    }
    replace_partitions(study.steps, paths["pathway_steps"], "target_cohort_id", ids)
    replace_partitions(study.path_stats, paths["pathway_stats"], "target_cohort_id", ids)
    write_csv(study.labelled_paths, paths["labelled_pathways"])
    write_csv(study.cleaned_paths, paths["cleaned_pathways"])
    write_parquet(study.line_rx, paths["line_prescriptions"])
    csv = {"labelled_pathways", "cleaned_pathways"}
    return {k: (v, "csv" if k in csv else "parquet") for k, v in paths.items()}


def persistence_tables(study: Study) -> dict[str, DataFrame]:
    cfg = study.cfg
    return {
        "treatment_episodes": study.episodes,
        "overall_treatment_duration": T.overall_treatment_duration(study.line_rx),
        "persistence_summary": T.persistence_summary(study.episodes, cfg),
        "persistent_starts_by_month": T.persistent_starts_by_month(study.episodes, cfg),
        "switch_gaps": T.switch_gaps(study.episodes, cfg),
        "discontinuations": study.stops,
        "fracture_after_discontinuation": study.post_stop_fractures,
        "monthly_utilization": study.monthly,
        "covariate_prevalence": study.prevalence,
    }


def run_persistence_stage(study: Study, out: str) -> dict:
    """Write the tables with rows per person (Parquet) and the persistence and switching summaries (CSV)."""
    paths = {}
    for name, df in persistence_tables(study).items():
        path = _join(out, name)
        if name in ("treatment_episodes", "discontinuations"):
            write_parquet(df, path)
            paths[name] = (path, "parquet")
        else:
            write_csv(df, path)
            paths[name] = (path, "csv")
    return paths


def estimation_tables(study: Study) -> dict[str, DataFrame]:
    return {
        "study_population": study.population,
        "propensity_scores": study.scores,
        "propensity_coefficients": study.coefficients,
        "strata": study.strata,
        "covariate_balance": study.balance,
        "cox_outcome_model": study.cox,
        "calibrated_p_values": study.calibrated_p,
        "calibrated_intervals": study.calibrated_ci,
        "kaplan_meier_curves": study.km,
    }


def run_estimation_stage(study: Study, out: str) -> dict:
    """Write populations, scores, balance, outcome models and calibration (Parquet, by comparison)."""
    paths = {}
    for name, df in estimation_tables(study).items():
        paths[name] = (_join(out, name), "parquet")
        write_parquet(df, paths[name][0], ["target_cohort_id", "comparator_cohort_id"])
    return paths


def export_tables(study: Study) -> dict[str, DataFrame]:
    cfg = study.cfg
    return {
        "balance": R.balance_export(study.balance, study.arm_sizes, cfg.min_cell_count),
        "preference_score_dist": E.preference_density(study.scores),
        "kaplan_meier_dist": S.survival_table(study.km, study.day_counts),
        "attrition": study.attrition,
        "follow_up_dist": E.follow_up_distribution(study.day_counts, study.grid, cfg.follow_up_probs),
        "exposure_summary": E.exposure_date_ranges(study.persons),
        "propensity_model": study.coefficients,
        "result_dimensions": R.result_dimensions(study.cdm.comparison, study.cdm.negative_control,
                                                 study.dimension_names),
        "cohort_counts": R.suppressed_counts(
            study.cohort_counts.select("cohort_definition_id", "cohort_entries", "cohort_subjects"),
            ["cohort_entries", "cohort_subjects"], cfg.min_cell_count),
    }


def run_export_stage(study: Study, out: str) -> dict:
    """Write the shareable tables as CSV with one header; main results also partitioned by comparison."""
    paths = {}
    for name, df in export_tables(study).items():
        paths[name] = (_join(out, name), "csv")
        write_csv(df, paths[name][0])
    return paths | run_main_results_stage(study, out) | run_dimension_stage(study, _join(out, "dimensions"))


@dataclass(frozen=True)
class Switches:
    cohorts: bool = True
    pathways: bool = True
    persistence: bool = True
    estimation: bool = True
    export: bool = True


def run_study(spark: SparkSession, location: str, out: str, switches: Switches = Switches(),
              cfg: StudyConfig = DEFAULT_STUDY, study: Study | None = None) -> DataFrame:
    """Run the study stages in order behind switches; returns (stage, table, path, rows) written."""
    s = study or Study.at(spark, location, cfg)
    written: list[tuple[str, str, str, str]] = []
    stages = [("cohorts", switches.cohorts, run_cohort_stage),
              ("pathways", switches.pathways, run_pathway_stage),
              ("persistence", switches.persistence, run_persistence_stage),
              ("estimation", switches.estimation, run_estimation_stage),
              ("export", switches.export, run_export_stage)]
    for stage, on, fn in stages:
        if on:
            for table, (path, fmt) in fn(s, _join(out, stage)).items():
                written.append((stage, table, path, fmt))
    rows = []
    for stage, table, path, fmt in written:
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        rows.append((stage, table, path, reader.format(fmt).load(path).count()))
    return spark.createDataFrame(rows, "stage string, table_name string, path string, row_count long")
