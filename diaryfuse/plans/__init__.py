"""Survey plans: cohort, stages, trip baseline, person activity, donors, fusion, build, audits."""
