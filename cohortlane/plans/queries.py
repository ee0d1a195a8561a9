"""Named study queries: each takes (spark, location) and returns a DataFrame.

``location`` is the folder holding one database's Parquet tables.  Queries over
the same database share one ``Study`` per session, so stage results computed
for one query are reused by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.config import DEFAULT_STUDY
from cohortlane.operators import cohorts as C
from cohortlane.operators import therapy as T
from cohortlane.operators.vocabulary import descendants
from cohortlane.plans import stages
from cohortlane.plans.study import Study
from cohortlane.sources.writers import run_folder

_SHARED: dict[tuple[int, str], Study] = {}


def shared_study(spark: SparkSession, location: str) -> Study:
    """The session's ``Study`` for a database folder, created on first use."""
    key = (id(spark), location)
    if key not in _SHARED:
        _SHARED[key] = Study.at(spark, location, DEFAULT_STUDY)
    return _SHARED[key]


def forget_shared() -> None:
    """Drop shared studies (and so their cached stage results)."""
    for s in _SHARED.values():
        for v in list(vars(s).values()):
            if isinstance(v, DataFrame):
                v.unpersist()
    _SHARED.clear()


# ---------------------------------------------------------------- vocabulary and prescriptions

def concept_set_resolution(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).resolved.select("codeset_id", "concept_id")


def concept_descendants(spark: SparkSession, location: str) -> DataFrame:
    """Descendants (depth >= 1) of the concepts listed in the fracture-history sets."""
    s = shared_study(spark, location)
    groups = [cs for _, cs in s.cfg.fracture_group_codesets()]
    roots = s.cdm.concept_set_item.filter(F.col("codeset_id").isin(groups)).select("concept_id")
    return descendants(s.cdm.concept_ancestor, roots, min_depth=1)


def drug_exposure_upsert(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).all_current_drugs


def qualifying_prescriptions(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).qualifying


def prescription_ledger(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).ledger


# ---------------------------------------------------------------- cohorts

def incident_diagnosis(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).incident


def osteoporosis_target_cohort(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).target


def yearly_target_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).yearly


def observed_entry_events(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).entry_events


def index_window_event_counts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).window_counts.select(
        "drug_exposure_id", "person_id", "class_id", "start_date", "diagnosis_count")


def drug_eras(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).drug_eras


def continuous_exposure_exit(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).exits


def collapse_cohort_rows(spark: SparkSession, location: str) -> DataFrame:
    """Ledger rows (missing end = start, rows ending before start dropped) collapsed per person."""
    from cohortlane.operators.intervals import collapse
    ledger = shared_study(spark, location).ledger
    rows = (ledger.select("cohort_definition_id", "subject_id", "cohort_start_date",
                          F.coalesce("cohort_end_date", "cohort_start_date").alias("cohort_end_date"),
                          "drug_exposure_id")
            .filter(F.col("cohort_end_date") >= F.col("cohort_start_date")))
    return collapse(rows, ["cohort_definition_id", "subject_id"], "cohort_start_date",
                    "cohort_end_date", salt_on=["drug_exposure_id"]).select(*C.COHORT_COLUMNS)


def treatment_era_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).treatment_eras


def inclusion_rule_masks(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).inclusion_masks.select(
        "cohort_definition_id", "person_id", "drug_exposure_id", "index_date", "inclusion_mask")


def best_event_per_person(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).best_events


def inclusion_rule_statistics(spark: SparkSession, location: str) -> DataFrame:
    return C.inclusion_statistics(shared_study(spark, location).inclusion_masks)


def new_user_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).new_users


def fracture_outcome_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).fracture_outcomes


def negative_control_outcome_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).negative_control_outcomes


def cohort_generation(spark: SparkSession, location: str) -> DataFrame:
    """All study cohorts, as the cohort stage wrote them beside the prescription ledger and the counts."""
    written = stages.run_cohort_stage(shared_study(spark, location), run_folder(spark, "cohorts"))
    table = spark.read.parquet(written["cohort"][0])
    return table.withColumn("cohort_definition_id", F.col("cohort_definition_id").cast("long")).select(*C.COHORT_COLUMNS)


def cohort_counts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).cohort_counts


# ---------------------------------------------------------------- pathways

def pathway_event_eras(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).event_eras


def combination_segments(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).segments


def pathway_steps(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).steps


def pathway_counts(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).path_counts


def pathway_stats(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).path_stats


def labelled_pathways(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).labelled_paths


def cleaned_pathways(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).cleaned_paths


def treatment_sequence(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).sequence


# ---------------------------------------------------------------- therapy lines

def therapy_lines(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).lines


def line_prescriptions(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).line_rx


def treatment_episodes(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).episodes


def overall_treatment_duration(spark: SparkSession, location: str) -> DataFrame:
    return T.overall_treatment_duration(shared_study(spark, location).line_rx)


def persistence_summary(spark: SparkSession, location: str) -> DataFrame:
    s = shared_study(spark, location)
    return T.persistence_summary(s.episodes, s.cfg)


def persistent_starts_by_month(spark: SparkSession, location: str) -> DataFrame:
    s = shared_study(spark, location)
    return T.persistent_starts_by_month(s.episodes, s.cfg)


def switch_gaps(spark: SparkSession, location: str) -> DataFrame:
    s = shared_study(spark, location)
    return T.switch_gaps(s.episodes, s.cfg)


def discontinuations(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).stops


def fracture_after_discontinuation(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).post_stop_fractures


# ---------------------------------------------------------------- characterization

def treated_demographics(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).demographics


def enriched_prescriptions(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).enriched


def monthly_utilization(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).monthly


def population_funnel(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).funnel


def fracture_history_covariates(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).fracture_history


def long_term_drug_use_covariate(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).long_term_use


def prior_conditions(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).prior_conditions


def baseline_covariates(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).covariates


def covariate_prevalence(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).prevalence


# ---------------------------------------------------------------- estimation

def settings_ingest(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).settings


def control_catalog(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).catalog.select(
        "target_cohort_id", "comparator_cohort_id", "outcome_id", "outcome_name", "true_effect_size")


def comparison_grid(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).grid


def study_population(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).population


def propensity_model(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).scores


def propensity_coefficients(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).coefficients


def score_trimming(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.estimation import trim_by_score
    return trim_by_score(shared_study(spark, location).scores)


def score_stratification(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).strata


def score_matching(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).matched


def variable_ratio_matching(spark: SparkSession, location: str) -> DataFrame:
    """Each target person with up to four comparators of a similar propensity score."""
    return shared_study(spark, location).matched_sets


def cox_outcome_model(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).cox


def covariate_balance(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).balance


def preference_score_density(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.estimation import preference_density
    return preference_density(shared_study(spark, location).scores)


def kaplan_meier_curves(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).km


def adjusted_survival_curves(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).adjusted_km


def matched_survival_curves(spark: SparkSession, location: str) -> DataFrame:
    """Weighted survival of both arms among 1:1 matched pairs, for every comparison and outcome."""
    return shared_study(spark, location).matched_curves


def sensitivity_analyses(spark: SparkSession, location: str) -> DataFrame:
    """Hazard ratios on treatment and by intent to treat, without (1, 2) and with (3, 4) a washout year."""
    return shared_study(spark, location).sensitivity


def subgroup_effects_by_risk_window(spark: SparkSession, location: str) -> DataFrame:
    """How much hazard ratios differ for older persons and steroid users, under both risk windows."""
    return shared_study(spark, location).subgroup_effects


def positive_control_calibration(spark: SparkSession, location: str) -> DataFrame:
    """Hazard ratios and intervals corrected for the error seen in controls of known effect."""
    return shared_study(spark, location).control_calibration


def first_line_characterization(spark: SparkSession, location: str) -> DataFrame:
    """What first-line patients of each drug class have in common when treatment starts."""
    return shared_study(spark, location).first_line_profile


def survival_table(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.survival import survival_table as table
    s = shared_study(spark, location)
    return table(s.km, s.day_counts)


def calibrated_p_values(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).calibrated_p


def calibrated_intervals(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).calibrated_ci


def attrition_table(spark: SparkSession, location: str) -> DataFrame:
    return shared_study(spark, location).attrition


def exposure_date_ranges(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.estimation import exposure_date_ranges as ranges
    return ranges(shared_study(spark, location).persons)


def follow_up_distribution(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.estimation import follow_up_distribution as dist
    s = shared_study(spark, location)
    return dist(s.day_counts, s.grid, s.cfg.follow_up_probs)


def approx_follow_up_quantiles(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.estimation import approx_follow_up_quantiles as approx
    return approx(shared_study(spark, location).day_counts)


# ---------------------------------------------------------------- results

def main_results(spark: SparkSession, location: str) -> DataFrame:
    """The shareable main results, written as CSV and by comparison."""
    s = shared_study(spark, location)
    stages.run_main_results_stage(s, run_folder(spark, "main-results"))
    return s.main


def blinded_results(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import blinded_results as blind
    return blind(shared_study(spark, location).main)


def power_table(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import power_table as power
    return power(shared_study(spark, location).main)


def control_coverage(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import control_coverage as coverage
    s = shared_study(spark, location)
    return coverage(s.main, s.catalog)


def effect_summary(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import effect_summary as summary
    s = shared_study(spark, location)
    return summary(s.main, s.cfg.min_cell_count)


def balance_export(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import balance_export as export
    s = shared_study(spark, location)
    return export(s.balance, s.arm_sizes, s.cfg.min_cell_count)


def result_dimensions(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import result_dimensions as dims
    s = shared_study(spark, location)
    return dims(s.cdm.comparison, s.cdm.negative_control, s.dimension_names)


def available_comparisons(spark: SparkSession, location: str) -> DataFrame:
    """Comparisons that involve the oral bisphosphonate new-user cohort in either arm."""
    from cohortlane.operators.results import available_comparisons as available
    return available(shared_study(spark, location).cdm.comparison, [966])


def small_cell_suppression(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import suppressed_counts
    s = shared_study(spark, location)
    counts = s.cohort_counts.select("cohort_definition_id", "cohort_entries", "cohort_subjects")
    return suppressed_counts(counts, ["cohort_entries", "cohort_subjects"], s.cfg.min_cell_count)


def table_one(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.results import table_one as t1
    s = shared_study(spark, location)
    families = [("Gender", 1), ("Age group", 3), ("Race", 4), ("Ethnicity", 5),
                ("Condition groups in the prior year", 210), ("Drug groups in the prior year", 410)]
    return t1(s.balance, s.cdm.concept, families)


# ---------------------------------------------------------------- stages and runs

def pathway_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Labelled path counts of all target cohorts; steps, statistics, cleaned paths and line prescriptions
    are written beside them."""
    s = shared_study(spark, location)
    stages.run_pathway_stage(s, run_folder(spark, "pathways"))
    return s.labelled_paths


def persistence_analysis(spark: SparkSession, location: str) -> DataFrame:
    """First-line persistence by class and stratum (the persistence stage's main summary)."""
    s = shared_study(spark, location)
    return T.persistence_summary(s.episodes, s.cfg)


def comparative_effect_study(spark: SparkSession, location: str) -> DataFrame:
    """Propensity-adjusted hazard ratios with calibrated p-values and intervals for every comparison
    and outcome (unsuppressed)."""
    from cohortlane.operators import calibration
    s = shared_study(spark, location)
    model = ["target_cohort_id", "comparator_cohort_id", "outcome_id"]
    fewest = s.cfg.min_controls_for_calibration
    p = calibration.calibrate_p(s.adjusted, s.negative_controls, fewest)
    return (s.adjusted.join(p.select(*model, "calibrated_p"), model, "left")
            .join(calibration.calibrate_intervals(s.adjusted, s.grid, fewest), model, "left"))


def adjusted_outcome_model(spark: SparkSession, location: str) -> DataFrame:
    """Propensity-adjusted hazard ratio of target against comparator for every comparison and outcome."""
    return shared_study(spark, location).adjusted


def comorbidity_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """Charlson, diabetes complication and stroke risk scores of the new users at index."""
    return shared_study(spark, location).risk_scores


def treatment_switch_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Persons of the main target cohort who went from one first line to one second line."""
    from cohortlane.operators.pathways import treatment_switches
    s = shared_study(spark, location)
    return treatment_switches(s.cleaned_paths, s.cfg.target_cohort_id)


def yearly_first_line_shares(spark: SparkSession, location: str) -> DataFrame:
    """Share of each first line among treated persons, by year of diagnosis."""
    from cohortlane.operators.pathways import first_line_shares
    s = shared_study(spark, location)
    years = {c: s.cfg.study_start.year + i for i, c in enumerate(s.cfg.yearly_cohort_ids)}
    return first_line_shares(s.cleaned_paths, years)


def filtered_results(spark: SparkSession, location: str) -> DataFrame:
    """Main results with comparator 965 or one of the outcomes 443 and 985."""
    from cohortlane.operators.results import filtered_results as chosen
    return chosen(shared_study(spark, location).main, comparators=[965], outcomes=[443, 985], any_of=True)


def covariate_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """The baseline covariates with their family and readable name; the tables of families, analyses and
    databases are written beside them."""
    s = shared_study(spark, location)
    stages.run_dimension_stage(s, run_folder(spark, "dimensions"))
    return s.covariate_dimensions


def result_export(spark: SparkSession, location: str) -> DataFrame:
    """The shareable main results, after all result tables were written with small counts suppressed."""
    s = shared_study(spark, location)
    stages.run_export_stage(s, run_folder(spark, "export"))
    return s.main


def inclusion_rule_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Entry events of the new-user cohorts per combination of inclusion rules, over all events and over each
    person's best one; the attrition by rule is written beside it."""
    s = shared_study(spark, location)
    stages.run_inclusion_stage(s, run_folder(spark, "inclusion"))
    return s.rule_combinations


def first_line_feature_distributions(spark: SparkSession, location: str) -> DataFrame:
    """Age and comorbidity scores of each class's first-line patients, those without any score included."""
    return shared_study(spark, location).first_line_distributions


def refill_gap_profile(spark: SparkSession, location: str) -> DataFrame:
    """Days between refills per drug class, beside the gap that its eras allow."""
    return shared_study(spark, location).refill_gaps


def first_year_adherence(spark: SparkSession, location: str) -> DataFrame:
    """Share of the first treatment year that prescriptions cover, per new starter and class."""
    return shared_study(spark, location).first_year_adherence


def fracture_incidence_rates(spark: SparkSession, location: str) -> DataFrame:
    """First fractures per 1,000 person-years by type, calendar year, gender and age."""
    return shared_study(spark, location).fracture_incidence


def comparison_dossier(spark: SparkSession, location: str) -> DataFrame:
    """All stored evidence on comparison 967 against 966 for any fragility fracture (443)."""
    from cohortlane.plans.evidence import dossier, store_evidence
    stored = store_evidence(shared_study(spark, location), run_folder(spark, "evidence"))
    return dossier(spark, stored, target=967, comparator=966, outcome=443)


def study_run(spark: SparkSession, location: str) -> DataFrame:
    """Run every stage into a fresh run folder; returns the tables written with their row counts."""
    return stages.run_study(spark, location, run_folder(spark, "study-run"),
                     study=shared_study(spark, location))


# ---------------------------------------------------------------- ingest and profiles

def cdm_ingest_validation(spark: SparkSession, location: str) -> DataFrame:
    """Rows per clinical table and validation reason (valid, unknown person or concept, bad dates); valid rows
    are written per table and the others to quarantine."""
    from cohortlane.sources.validation import ingest_cdm
    return ingest_cdm(spark, location, run_folder(spark, "ingest"))


def approx_concept_prevalence(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.approx import concept_prevalence
    s = shared_study(spark, location)
    return concept_prevalence(s.cdm.condition_occurrence, s.current_drugs, s.cdm.procedure_occurrence)


def approx_monthly_active_users(spark: SparkSession, location: str) -> DataFrame:
    from cohortlane.operators.approx import monthly_active_users
    return monthly_active_users(shared_study(spark, location).qualifying)


def subgroup_interactions(spark: SparkSession, location: str) -> DataFrame:
    """Hazard-ratio interaction between persons aged 75+ at index and younger ones."""
    from cohortlane.operators.estimation import subgroup_interactions as interactions
    return interactions(shared_study(spark, location).age_day_counts, None, "age_75_plus")
