"""cohortlane: longitudinal cohort and treatment-pathway analytics on Spark.

The library turns patient records held in the OMOP Common Data Model into study
cohorts, treatment pathways, lines of therapy, persistence summaries, baseline
features and comparative-effect estimates.  Every operator is a function from
DataFrames to a DataFrame; the heavy work runs as Spark joins, aggregates and
windows keyed by person, so the same code runs on a laptop and on a cluster.
"""

from cohortlane.config import StudyConfig, DEFAULT_STUDY
from cohortlane.sources.cdm import Cdm, load_cdm

__all__ = ["StudyConfig", "DEFAULT_STUDY", "Cdm", "load_cdm"]
