"""DataFrame-to-DataFrame operators: cohorts, daily metrics, arm statistics and input checks."""
