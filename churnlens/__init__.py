"""churnlens: churn, retention and model-monitoring analytics on Spark DataFrames.

The library cleans monthly player activity, derives account lifetimes and churn
labels, estimates Kaplan-Meier survival, trains and applies early-churn
classifiers, and monitors their ranking quality, calibration and feature drift,
overall and per partner-state segment.  Every operator is a DataFrame-to-DataFrame
function so that Catalyst plans whole jobs and the work scales with the cluster.
"""

__version__ = "0.1.0"
