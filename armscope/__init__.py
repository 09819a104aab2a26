"""armscope: A/B experiment analysis of product telemetry on Spark.

Session and interaction logs are split into an experiment arm and a control
arm, six daily per-session engagement rates are computed per arm, and the arms
are compared by effect size, Welch's t-test and post-hoc power.  Every step is
a DataFrame operation, so the same code analyses one experiment or all of them
at once and scales with the cluster.
"""

from armscope.spec import EVENTS, METRICS, Experiment, InvalidExperiment

__all__ = ["EVENTS", "METRICS", "Experiment", "InvalidExperiment"]
