"""DataFrame operators of the study: cohorts, pathways, therapy lines, features,
estimation, survival, calibration and result tables."""
