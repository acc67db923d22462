"""DataFrame -> DataFrame operators of the cohort build, reports, checks and survival analysis."""
