"""Study parameters.

The osteoporosis treatment study is a configuration of the generic operators:
concept-set ids, calendar bounds, gaps and thresholds all live here so that the
operators stay free of study constants.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class NewUserSpec:
    """A new-user cohort: first-line users of some drug classes.

    ``entry_classes`` are the drug classes whose first observed prescription is
    the index event; ``other_codeset`` lists drugs that must not occur between
    observation start and the index day; ``era_codeset`` and ``era_gap`` build
    the exposure eras whose end is the cohort exit.
    """

    cohort_id: int
    entry_classes: tuple[int, ...]
    other_codeset: int
    era_codeset: int
    era_gap: int


@dataclass(frozen=True)
class StudyConfig:
    # Calendar window of the study; target cohort entries and monthly series use it.
    study_start: dt.date = dt.date(2012, 1, 1)
    study_end: dt.date = dt.date(2021, 12, 31)
    # Gender concept for women and the minimum age at diagnosis.
    female_concept_id: int = 8532
    male_concept_id: int = 8507
    min_age: int = 50
    # Concept sets: diagnosis, any fracture, fracture after a treatment stop,
    # long-term steroid use.
    diagnosis_codeset: int = 1
    fracture_codeset: int = 2
    post_stop_fracture_codeset: int = 51
    steroid_codeset: int = 50
    # Target cohort 1 and its per-year sub-cohorts 2..11.
    target_cohort_id: int = 1
    first_yearly_cohort_id: int = 2
    # Outcome cohorts: cohort id -> concept set, each entry followed this many days.
    outcome_codesets: tuple[tuple[int, int], ...] = (
        (443, 2), (984, 3), (985, 4), (986, 5), (987, 6),
    )
    outcome_follow_days: int = 365
    # New-user cohorts: id, entry classes, other-drug set, era set, era gap.
    new_users: tuple[NewUserSpec, ...] = (
        NewUserSpec(967, (1004,), 21, 14, 210),
        NewUserSpec(968, (1001, 1002), 22, 17, 395),
        NewUserSpec(966, (1001,), 23, 11, 395),
        NewUserSpec(965, (1002,), 24, 12, 395),
    )
    # Fracture-history covariates: group g uses concept set offset + g.
    fracture_group_codeset_offset: int = 30
    fracture_groups: tuple[int, ...] = tuple(range(1, 20))
    lookback_windows: tuple[tuple[int, int], ...] = ((365, 800), (30, 801))
    fracture_covariate_base: int = 100_000_000
    # Long-term drug use covariate: lookback days and minimum span.
    long_term_lookback: int = 365
    long_term_min_span: int = 90
    long_term_covariate: int = 200_000_802
    # Continuous features: age in years and the comorbidity scores.
    age_covariate: int = 1002
    score_covariates: dict[str, int] = field(
        default_factory=lambda: {"charlson": 1901, "dcsi": 1902, "cha2ds2_vasc": 1904})
    # Pathways: depth of a path; label order of class bits (highest bits first,
    # then bit 0 before bit 1) as the study reports combinations.
    pathway_depth: int = 3
    label_bit_order: tuple[int, ...] = (5, 4, 3, 2, 0, 1)
    # Persistence: classes whose refill gap is not checked, the long refill gap,
    # grace periods, the persistence threshold and eligibility before study end.
    refill_exempt_classes: tuple[int, ...] = (1001, 1002)
    refill_gap_days: int = 365
    long_grace_classes: tuple[int, ...] = (1001, 1002)
    long_grace_days: int = 365
    short_grace_days: int = 180
    persistence_days: int = 340
    eligibility_days: int = 365
    stop_classes: tuple[int, ...] = (1001, 1002, 1004)
    stop_groups: tuple[tuple[int, str], ...] = ((1004, "dmab"), (1001, "bp"), (1002, "bp"))
    stop_bucket_extra_days: int = 90
    # Results: the smallest count that may be shared, and the database id.
    min_cell_count: int = 5
    database_id: str = "synthetic"
    analysis_id: int = 1
    # Estimation settings.
    strata_count: int = 5
    caliper_sd: float = 0.2
    max_ratio: int = 4
    washout_days: int = 365
    cv_folds: int = 10
    reg_grid: tuple[float, ...] = (0.0002, 0.001, 0.004, 0.016)
    min_controls_for_calibration: int = 5
    follow_up_probs: tuple[float, ...] = (0.0, 0.10, 0.25, 0.50, 0.75, 0.90, 1.0)

    @property
    def yearly_cohort_ids(self) -> list[int]:
        n = self.study_end.year - self.study_start.year + 1
        return [self.first_yearly_cohort_id + i for i in range(n)]

    @property
    def target_cohort_ids(self) -> list[int]:
        return [self.target_cohort_id, *self.yearly_cohort_ids]

    @property
    def new_user_ids(self) -> list[int]:
        return [s.cohort_id for s in self.new_users]

    def fracture_group_codesets(self) -> list[tuple[int, int]]:
        return [(g, self.fracture_group_codeset_offset + g) for g in self.fracture_groups]


DEFAULT_STUDY = StudyConfig()
