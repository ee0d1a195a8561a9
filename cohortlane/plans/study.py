"""The study as one lazily built plan over one database.

``Study`` wires the operators together.  Each property is one stage result,
built on first use; the few results that many later stages read (current
prescriptions, resolved concept sets, the cohort tables) are materialized so
that their lineage is cut and they are computed once.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.config import DEFAULT_STUDY, StudyConfig
from cohortlane.operators import calibration as Cal
from cohortlane.operators import cohorts as C
from cohortlane.operators import estimation as E
from cohortlane.operators import features as F_
from cohortlane.operators import results as R
from cohortlane.operators import sensitivity as W
from cohortlane.operators import survival as S
from cohortlane.operators import pathways as P
from cohortlane.operators import profiles as O
from cohortlane.operators import propensity as M
from cohortlane.operators import therapy as T
from cohortlane.operators.vocabulary import resolve_concept_sets
from cohortlane.session import bounded_broadcast, materialize
from cohortlane.sources.cdm import Cdm, load_cdm


STAGE_DRUG_COLUMNS = ["drug_exposure_id", "person_id", "drug_concept_id", "drug_source_concept_id",
                      "drug_exposure_start_date", "drug_exposure_end_date", "days_supply", "etl_loaded_at"]


class Study:
    """All stage results of the study for one CDM database."""

    def __init__(self, cdm: Cdm, cfg: StudyConfig = DEFAULT_STUDY):
        self.cdm = cdm
        self.cfg = cfg
        self.spark: SparkSession = cdm.spark

    @classmethod
    def at(cls, spark: SparkSession, location: str, cfg: StudyConfig = DEFAULT_STUDY) -> "Study":
        return cls(load_cdm(spark, location), cfg)

    def _frame(self, rows, schema: str) -> DataFrame:
        return self.spark.createDataFrame(list(rows), schema)

    # ------------------------------------------------------------------ base tables
    @cached_property
    def current_drugs(self) -> DataFrame:
        """Current prescriptions with the columns that study stages read; free text stays in the source."""
        return self.cdm.current_drugs(STAGE_DRUG_COLUMNS)

    @cached_property
    def all_current_drugs(self) -> DataFrame:
        """Current prescriptions with every column, as a table of their own."""
        return self.cdm.current_drugs()

    @cached_property
    def resolved(self) -> DataFrame:
        r = materialize(resolve_concept_sets(self.cdm.concept_set_item, self.cdm.concept,
                                             self.cdm.concept_ancestor))
        return bounded_broadcast(r)

    def members(self, *codesets: int) -> DataFrame:
        return self.resolved.filter(F.col("codeset_id").isin(list(codesets)))

    @cached_property
    def periods(self) -> DataFrame:
        return C.valid_periods(self.cdm.observation_period)

    @cached_property
    def drug_class(self) -> DataFrame:
        return bounded_broadcast(self.cdm.drug_class, 64)

    @cached_property
    def drug_regimen(self) -> DataFrame:
        return bounded_broadcast(self.cdm.drug_regimen)

    def condition_events(self, codeset: int) -> DataFrame:
        """(person_id, event_date, condition_occurrence_id) of conditions in one set."""
        return C.condition_events(self.cdm.condition_occurrence, self.members(codeset)) \
            .drop("codeset_id")

    def dated_conditions(self, *codesets: int) -> DataFrame:
        return C.condition_events(self.cdm.condition_occurrence, self.members(*codesets)).select(
            "person_id", "codeset_id", "event_date")

    # ------------------------------------------------------------------ prescriptions
    @cached_property
    def qualifying(self) -> DataFrame:
        return C.qualifying_prescriptions(self.current_drugs, self.drug_regimen)

    @cached_property
    def ledger(self) -> DataFrame:
        return C.prescription_ledger(self.current_drugs, self.drug_regimen, self.drug_class)

    @cached_property
    def drug_eras(self) -> DataFrame:
        return C.drug_eras(self.current_drugs, self.resolved, self.drug_class)

    # ------------------------------------------------------------------ target cohorts
    @cached_property
    def incident(self) -> DataFrame:
        return C.incident_diagnosis(self.cdm.condition_occurrence, self.cdm.person,
                                    self.members(self.cfg.diagnosis_codeset), self.cfg)

    @cached_property
    def target(self) -> DataFrame:
        return materialize(C.target_cohort(self.incident, self.periods, self.cfg))

    @cached_property
    def yearly(self) -> DataFrame:
        return C.yearly_cohorts(self.target, self.cfg)

    @cached_property
    def targets(self) -> DataFrame:
        return self.target.unionByName(self.yearly)

    # ------------------------------------------------------------------ treatment eras
    @cached_property
    def entries(self) -> DataFrame:
        return C.observed_entries(self.qualifying, self.periods)

    @cached_property
    def entry_events(self) -> DataFrame:
        return C.observed_entry_events(self.entries)

    @cached_property
    def window_counts(self) -> DataFrame:
        dx = self.condition_events(self.cfg.diagnosis_codeset)
        return C.index_window_counts(self.entries, dx)

    @cached_property
    def daily_exits(self) -> DataFrame:
        codeset = self.cfg.diagnosis_codeset
        return C.daily_exits(self.qualifying, self.periods, self.dated_conditions(codeset), self.drug_eras, codeset)

    @cached_property
    def exits(self) -> DataFrame:
        return C.continuous_exposure_exit(self.qualifying, self.daily_exits)

    @cached_property
    def treatment_eras(self) -> DataFrame:
        return materialize(C.treatment_era_cohorts(self.daily_exits))

    # ------------------------------------------------------------------ new users
    @cached_property
    def new_user_specs(self) -> DataFrame:
        rows = [(s.cohort_id, c, s.other_codeset) for s in self.cfg.new_users for c in s.entry_classes]
        return self._frame(rows, "cohort_definition_id long, class_id long, other_codeset long")

    @cached_property
    def candidates(self) -> DataFrame:
        return C.new_user_candidates(self.entries, self.new_user_specs)

    @cached_property
    def rule_events(self) -> DataFrame:
        """First diagnosis at an eligible age, fracture and prescription of each other-drug set per period."""
        cfg = self.cfg
        people = self.cdm.person.filter(F.col("gender_concept_id") == cfg.female_concept_id) \
            .select("person_id", "year_of_birth")
        diagnoses = self.dated_conditions(cfg.diagnosis_codeset).join(people, "person_id").filter(
            F.year("event_date") - F.col("year_of_birth") >= cfg.min_age).drop("year_of_birth")
        drugs = (self.current_drugs.select("person_id", F.col("drug_concept_id").alias("concept_id"),
                                           F.col("drug_exposure_start_date").alias("event_date"))
                 .join(F.broadcast(self.members(*{s.other_codeset for s in cfg.new_users})), "concept_id")
                 .select("person_id", "codeset_id", "event_date"))
        return C.first_events(self.periods, diagnoses.unionByName(self.dated_conditions(cfg.fracture_codeset))
                              .unionByName(drugs))

    def rule_masks(self, candidates: DataFrame) -> DataFrame:
        return C.rule_masks(candidates, self.rule_events, self.cfg.diagnosis_codeset, self.cfg.fracture_codeset)

    @cached_property
    def inclusion_masks(self) -> DataFrame:
        return materialize(self.rule_masks(C.first_candidates(self.candidates)))

    @cached_property
    def best_events(self) -> DataFrame:
        return C.best_events(self.rule_masks(self.candidates))

    @cached_property
    def rule_combinations(self) -> DataFrame:
        """Events per combination of inclusion rules: all candidates (mode 0), one per person (mode 1)."""
        masks = materialize(self.rule_masks(self.candidates))
        cohorts = self._frame([(i,) for i in self.cfg.new_user_ids], "cohort_definition_id long")
        return materialize(C.rule_combinations(C.mask_counts([masks, C.best_events(masks)]), cohorts, modes=2))

    @cached_property
    def new_user_eras(self) -> DataFrame:
        specs = self._frame([(s.cohort_id, s.era_codeset, s.era_gap) for s in self.cfg.new_users],
                            "era_key long, codeset_id long, gap int")
        return C.concept_set_eras(self.current_drugs, self.resolved, specs)

    @cached_property
    def new_users(self) -> DataFrame:
        return materialize(C.new_user_cohorts(self.inclusion_masks, self.new_user_eras))

    # ------------------------------------------------------------------ outcomes
    @cached_property
    def fracture_outcomes(self) -> DataFrame:
        specs = self._frame(self.cfg.outcome_codesets, "cohort_definition_id long, codeset_id long")
        return C.fracture_outcome_cohorts(self.cdm.condition_occurrence, self.resolved, self.periods,
                                          specs, self.cfg.outcome_follow_days)

    @cached_property
    def negative_control_outcomes(self) -> DataFrame:
        return C.negative_control_cohorts(self.cdm.negative_control, self.cdm.condition_occurrence,
                                          self.cdm.procedure_occurrence, self.cdm.concept_ancestor)

    # ------------------------------------------------------------------ cohort table
    @cached_property
    def cohorts(self) -> DataFrame:
        parts = [self.target, self.yearly, self.treatment_eras, self.new_users,
                 self.fracture_outcomes, self.negative_control_outcomes]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p.select(*C.COHORT_COLUMNS))
        return out

    @cached_property
    def cohort_names(self) -> DataFrame:
        classes = self.cdm.drug_class.select(F.col("class_id").alias("cohort_definition_id"),
                                             F.col("class_name").alias("cohort_name"))
        controls = self.cdm.negative_control.groupBy(
            F.col("outcome_concept_id").alias("cohort_definition_id")).agg(
            F.min(F.trim("outcome_name")).alias("cohort_name"))
        return classes.unionByName(controls).groupBy("cohort_definition_id").agg(
            F.first("cohort_name").alias("cohort_name"))

    @cached_property
    def dimension_names(self) -> DataFrame:
        """Readable names of every study cohort: classes, controls, outcome sets and new users."""
        outcome_sets = self._frame(self.cfg.outcome_codesets, "cohort_definition_id long, codeset_id long")
        set_names = (self.cdm.concept_set_item.groupBy("codeset_id").agg(F.min("codeset_name").alias("n"))
                     .join(F.broadcast(outcome_sets), "codeset_id")
                     .select("cohort_definition_id", F.col("n").alias("cohort_name")))
        nu = self._frame([(s.cohort_id, c) for s in self.cfg.new_users for c in s.entry_classes],
                         "cohort_definition_id long, class_id long")
        nu_names = (nu.join(self.cdm.drug_class.select("class_id", "class_name"), "class_id")
                    .groupBy("cohort_definition_id")
                    .agg(F.concat(F.lit("New users of "),
                                  F.array_join(F.array_sort(F.collect_list("class_name")), " or "))
                         .alias("cohort_name")))
        return self.cohort_names.unionByName(set_names).unionByName(nu_names)

    @cached_property
    def cohort_counts(self) -> DataFrame:
        ledger_rows = self.ledger.select(*C.COHORT_COLUMNS)
        return C.cohort_counts(self.cohorts.unionByName(ledger_rows), self.cohort_names)

    # ------------------------------------------------------------------ pathways
    @cached_property
    def event_eras(self) -> DataFrame:
        return P.pathway_event_eras(self.targets, self.treatment_eras, self.drug_class)

    @cached_property
    def segments(self) -> DataFrame:
        return P.combination_segments(self.event_eras)

    @cached_property
    def steps(self) -> DataFrame:
        return materialize(P.pathway_steps(self.segments, self.cfg.pathway_depth))

    @cached_property
    def path_counts(self) -> DataFrame:
        return P.pathway_counts(self.steps, self.cfg.pathway_depth)

    @cached_property
    def path_stats(self) -> DataFrame:
        return P.pathway_stats(self.spark, self.targets, self.steps, self.cfg.target_cohort_ids)

    @cached_property
    def class_names(self) -> dict[int, str]:
        return P.class_names_by_bit(self.cdm.drug_class)

    @cached_property
    def labelled_paths(self) -> DataFrame:
        return P.labelled_pathways(self.path_counts, self.class_names, self.cfg.label_bit_order)

    @cached_property
    def cleaned_paths(self) -> DataFrame:
        return P.cleaned_pathways(self.path_counts, self.class_names, self.cfg.label_bit_order)

    @cached_property
    def sequence(self) -> DataFrame:
        return P.treatment_sequence(self.steps, self.cfg.target_cohort_id, self.cfg.pathway_depth)

    # ------------------------------------------------------------------ therapy lines
    @cached_property
    def lines(self) -> DataFrame:
        return T.therapy_lines(self.sequence, self.treatment_eras, self.drug_class, self.periods)

    @cached_property
    def line_rx(self) -> DataFrame:
        return materialize(T.line_prescriptions(self.lines, self.ledger, self.drug_class))

    @cached_property
    def episodes(self) -> DataFrame:
        return materialize(T.treatment_episodes(self.line_rx, self.cfg))

    @cached_property
    def stops(self) -> DataFrame:
        return T.discontinuations(self.episodes, self.cfg)

    @cached_property
    def post_stop_fractures(self) -> DataFrame:
        return T.fracture_after_discontinuation(
            self.stops, self.condition_events(self.cfg.post_stop_fracture_codeset), self.cfg)

    # ------------------------------------------------------------------ characterization
    @cached_property
    def demographics(self) -> DataFrame:
        return F_.treated_demographics(self.cdm.person, self.periods, self.ledger, self.cfg)

    @cached_property
    def enriched(self) -> DataFrame:
        return F_.enriched_prescriptions(self.ledger, self.demographics)

    @cached_property
    def monthly(self) -> DataFrame:
        ids = self.cdm.drug_class.select(F.col("ledger_cohort_id").alias("cohort_definition_id"))
        return F_.monthly_utilization(self.enriched, ids, self.cfg)

    @cached_property
    def funnel(self) -> DataFrame:
        dx = self.condition_events(self.cfg.diagnosis_codeset).select("person_id", "event_date")
        return F_.population_funnel(self.spark, self.cdm.person, dx, self.cfg)

    @cached_property
    def fracture_group_members(self) -> DataFrame:
        groups = self._frame(self.cfg.fracture_group_codesets(), "group long, codeset_id long")
        return self.resolved.join(F.broadcast(groups), "codeset_id").select("group", "concept_id")

    @cached_property
    def fracture_history(self) -> DataFrame:
        return F_.fracture_history_covariates(self.new_users, self.cdm.condition_occurrence,
                                              self.fracture_group_members, self.cfg)

    @cached_property
    def steroid_exposures(self) -> DataFrame:
        return (self.current_drugs
              .join(F.broadcast(self.members(self.cfg.steroid_codeset).select(
                  F.col("concept_id").alias("drug_concept_id"))), "drug_concept_id")
              .select("person_id", F.col("drug_exposure_start_date").alias("start"),
                      C.exposure_end().alias("end")))

    @cached_property
    def long_term_use(self) -> DataFrame:
        return F_.long_term_drug_use(self.new_users, self.steroid_exposures, self.cfg)

    @cached_property
    def prior_conditions(self) -> DataFrame:
        return F_.prior_conditions(self.target, self.cdm.condition_occurrence, self.cdm.concept,
                                   self.cdm.concept_ancestor)

    @cached_property
    def excluded(self) -> DataFrame:
        return F_.excluded_concepts(self.cdm.comparison, self.cdm.concept_ancestor)

    @cached_property
    def covariates(self) -> DataFrame:
        return materialize(F_.baseline_covariates(
            self.new_users, self.cdm.person, self.cdm.condition_occurrence, self.current_drugs,
            self.cdm.concept_ancestor, self.excluded))

    @cached_property
    def covariate_dimensions(self) -> DataFrame:
        return R.covariate_dimensions(self.covariates, self.cdm.concept, self.cfg.database_id, self.cfg.analysis_id)

    @cached_property
    def prevalence(self) -> DataFrame:
        return F_.covariate_prevalence(self.covariates, self.new_users)

    @cached_property
    def first_line_cohort(self) -> DataFrame:
        """First-line patients by drug class, from the start of their treatment."""
        return materialize(self.episodes.filter(F.col("line") == 1).select(
            F.col("class_id").alias("cohort_definition_id"), F.col("person_id").alias("subject_id"),
            F.col("line_start").alias("cohort_start_date")).distinct())

    @cached_property
    def first_line_distributions(self) -> DataFrame:
        """Age and comorbidity scores of each class's first-line patients at treatment start."""
        scores = self.risk_scores_of(self.first_line_cohort)
        values = F_.age_and_scores(self.first_line_cohort, self.cdm.person, scores, self.cfg)
        ids = [self.cfg.age_covariate, *self.cfg.score_covariates.values()]
        return F_.value_distributions(values, self.first_line_cohort, ids).withColumnRenamed("cohort_definition_id", "class_id")

    @cached_property
    def first_line_profile(self) -> DataFrame:
        """Share of each class's first-line patients with each feature at treatment start."""
        cohort = self.first_line_cohort
        conditions = self.cdm.condition_occurrence
        features = [
            F_.baseline_covariates(cohort, self.cdm.person, conditions, self.current_drugs,
                                   self.cdm.concept_ancestor, self._frame([], "concept_id long")),
            F_.fracture_history_covariates(cohort, conditions, self.fracture_group_members, self.cfg),
            F_.long_term_drug_use(cohort, self.steroid_exposures, self.cfg).select(
                "cohort_definition_id", "subject_id", F.lit(self.cfg.long_term_covariate).alias("covariate_id"),
                F.lit(1.0).alias("covariate_value"))]
        return F_.covariate_prevalence(reduce(DataFrame.unionByName, features), cohort).select(
            F.col("cohort_definition_id").alias("class_id"), "covariate_id",
            F.col("sum_value").alias("person_count"), F.col("average_value").alias("share"))

    # ------------------------------------------------------------------ profiles
    @cached_property
    def refill_gaps(self) -> DataFrame:
        return O.refill_gap_profile(materialize(O.refill_gaps(self.current_drugs, self.resolved, self.drug_class)))

    @cached_property
    def first_year_adherence(self) -> DataFrame:
        return O.first_year_adherence(self.qualifying, self.periods)

    @cached_property
    def fracture_incidence(self) -> DataFrame:
        outcomes = self._frame(self.cfg.outcome_codesets, "outcome_id long, codeset_id long")
        fractures = self.dated_conditions(*[s for _, s in self.cfg.outcome_codesets]).join(F.broadcast(outcomes), "codeset_id")
        return O.fracture_incidence(self.cdm.person, self.periods, fractures, [o for o, _ in self.cfg.outcome_codesets])

    # ------------------------------------------------------------------ estimation
    @cached_property
    def settings(self) -> DataFrame:
        return E.settings_ingest(self.cdm.comparison)

    @cached_property
    def catalog(self) -> DataFrame:
        return E.control_catalog(self.cdm.negative_control)

    @cached_property
    def grid(self) -> DataFrame:
        return materialize(E.comparison_grid(self.settings, self.catalog, self.cfg.analysis_id))

    @cached_property
    def persons(self) -> DataFrame:
        return materialize(E.comparison_persons(self.settings, self.new_users))

    @cached_property
    def outcome_events(self) -> DataFrame:
        return E.outcome_events(self.fracture_outcomes.unionByName(self.negative_control_outcomes))

    @cached_property
    def outcome_stats(self) -> DataFrame:
        return materialize(E.outcome_stats(self.persons, self.grid, self.outcome_events))

    @cached_property
    def population(self) -> DataFrame:
        return E.study_population(self.persons, self.grid, self.outcome_stats)

    @cached_property
    def day_counts(self) -> DataFrame:
        return materialize(E.model_day_counts(self.persons, self.grid, self.outcome_stats))

    @cached_property
    def strata_day_counts(self) -> DataFrame:
        return E.model_day_counts(self.persons, self.grid, self.outcome_stats, self.strata)

    @cached_property
    def age_day_counts(self) -> DataFrame:
        """Counts by day and by whether persons are 75 or older at index."""
        levels = E.age_subgroup(self.persons, self.cdm.person, 75).select(
            *E.PAIR, "subject_id", F.col("level").alias("stratum_id"), F.lit(0.0).alias("propensity_score"))
        return materialize(E.model_day_counts(self.persons, self.grid, self.outcome_stats, levels))

    @cached_property
    def attrition(self) -> DataFrame:
        return E.attrition(self.persons, self.new_users, self.grid, self.outcome_stats, self.day_counts,
                           self.cfg.min_cell_count)

    @cached_property
    def _propensity(self):
        scores, coefs = M.fit_propensity(self.spark, M.propensity_features(self.persons, self.covariates), self.cfg)
        return materialize(scores), materialize(coefs)

    @cached_property
    def scores(self) -> DataFrame:
        return self._propensity[0]

    @cached_property
    def coefficients(self) -> DataFrame:
        return E.ranked_coefficients(self._propensity[1], self.cdm.concept)

    @cached_property
    def strata(self) -> DataFrame:
        return materialize(E.stratify(self.scores, self.cfg.strata_count))

    @cached_property
    def matched(self) -> DataFrame:
        return E.match_on_score(self.scores, self.cfg.caliper_sd)

    @cached_property
    def matched_sets(self) -> DataFrame:
        return E.match_on_score(self.scores, self.cfg.caliper_sd, self.cfg.max_ratio)

    @cached_property
    def matched_curves(self) -> DataFrame:
        return S.weighted_curve(S.matched_day_counts(self.matched, self.persons, self.grid, self.outcome_stats))

    @cached_property
    def cox(self) -> DataFrame:
        return materialize(E.complete_grid(E.cox_outcome_model(self.day_counts), self.grid))

    @cached_property
    def adjusted(self) -> DataFrame:
        """Propensity-adjusted hazard ratios: Cox models stratified by score stratum."""
        return materialize(E.complete_grid(
            E.stratified_outcome_model(self.day_counts, self.strata_day_counts), self.grid))

    # ------------------------------------------------------------------ sensitivity
    @cached_property
    def observed_persons(self) -> DataFrame:
        return materialize(W.with_period(self.persons, self.periods))

    @cached_property
    def risk_windows(self) -> dict[str, tuple[DataFrame, DataFrame]]:
        """Persons and their outcome dates, on treatment and by intent to treat."""
        itt = W.intent_to_treat(self.observed_persons)
        return {"on_treatment": (self.observed_persons, self.outcome_stats),
                "itt": (itt, materialize(E.outcome_stats(itt, self.grid, self.outcome_events)))}

    @cached_property
    def sensitivity(self) -> DataFrame:
        """Unadjusted hazard ratios under both risk windows, without and then with a washout."""
        runs = [(W.after_washout(persons, days), stats) for days in (0, self.cfg.washout_days)
                for persons, stats in self.risk_windows.values()]
        models = [E.complete_grid(E.cox_outcome_model(materialize(E.model_day_counts(persons, self.grid, stats))),
                                  self.grid).select(F.lit(number).alias("analysis_id"), "*")
                  for number, (persons, stats) in enumerate(runs, 1)]
        return reduce(DataFrame.unionByName, models)

    @cached_property
    def subgroup_effects(self) -> DataFrame:
        groups = materialize(W.subgroup_members(self.persons, self.cdm.person, self.long_term_use))
        counts = {window: materialize(E.model_day_counts(persons, self.grid, stats, groups))
                  for window, (persons, stats) in self.risk_windows.items()}
        return W.subgroup_effects(counts, self.grid, self.negative_controls,
                                  self.cfg.min_controls_for_calibration, self.cfg.min_cell_count)

    @cached_property
    def control_calibration(self) -> DataFrame:
        """Estimates of all outcomes and positive controls, calibrated on controls of both kinds."""
        catalog = E.control_catalog(self.cdm.negative_control, E.known_effects(self.cdm.table("positive_control")))
        grid = materialize(E.comparison_grid(self.settings, catalog, self.cfg.analysis_id))
        added = materialize(grid.join(self.grid, E.MODEL, "left_anti"))
        events = E.outcome_events(self.cdm.table("positive_control_event").select(
            F.col("outcome_id").alias("cohort_definition_id"), F.col("person_id").alias("subject_id"),
            F.col("event_date").alias("cohort_start_date")))
        counts = E.model_day_counts(self.persons, added, materialize(E.outcome_stats(self.persons, added, events)))
        estimates = materialize(self.cox.unionByName(
            E.complete_grid(E.cox_outcome_model(materialize(counts)), added)).select(
            *E.MODEL, "log_rr", "se_log_rr"))
        calibrated = Cal.calibrate_intervals(estimates, grid, self.cfg.min_controls_for_calibration)
        return (grid.select(*E.MODEL, "true_effect_size").join(estimates, E.MODEL)
                .join(calibrated, E.MODEL))

    def risk_scores_of(self, cohort: DataFrame) -> DataFrame:
        categories = self.cdm.table("comorbidity_category").withColumnRenamed("score", "score_id")
        return F_.risk_scores(cohort, self.cdm.condition_occurrence, self.cdm.concept_ancestor, categories)

    @cached_property
    def risk_scores(self) -> DataFrame:
        return self.risk_scores_of(self.new_users)

    @cached_property
    def negative_controls(self) -> DataFrame:
        return self.grid.filter(~F.col("outcome_of_interest") & (F.col("true_effect_size") == 1))

    @cached_property
    def calibrated_p(self) -> DataFrame:
        return Cal.calibrate_p(self.cox, self.negative_controls, self.cfg.min_controls_for_calibration)

    @cached_property
    def calibrated_ci(self) -> DataFrame:
        return Cal.calibrate_intervals(self.cox, self.grid, self.cfg.min_controls_for_calibration)

    @cached_property
    def balance(self) -> DataFrame:
        return materialize(E.covariate_balance(self.strata, self.persons, self.covariates))

    @cached_property
    def arm_sizes(self) -> DataFrame:
        return self.persons.groupBy("target_cohort_id", "comparator_cohort_id").agg(
            F.count_if(F.col("treatment") == 1).alias("n_target"),
            F.count_if(F.col("treatment") == 0).alias("n_comparator"))

    @cached_property
    def km(self) -> DataFrame:
        return materialize(S.kaplan_meier(self.day_counts))

    @cached_property
    def adjusted_km(self) -> DataFrame:
        counts = self.strata_day_counts
        return S.adjusted_kaplan_meier(counts, S.stratum_weights(counts))

    @cached_property
    def main(self) -> DataFrame:
        return materialize(R.main_results(self.cox, self.calibrated_p, self.calibrated_ci,
                                          self.cfg.database_id, self.cfg.analysis_id,
                                          self.cfg.min_cell_count))
