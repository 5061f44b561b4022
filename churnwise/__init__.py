"""churnwise: data work around a binary churn classifier, as Spark DataFrame operators.

Profiling, drift measurement, feature preparation, model fitting, batch scoring and
score evaluation all take Spark DataFrames and return Spark DataFrames, so every step
scales with the cluster and its results are ordinary tables.
"""

__version__ = "0.1.0"
