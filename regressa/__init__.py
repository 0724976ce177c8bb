"""Regression analytics on Spark.

Profiling, leakage-free preprocessing, linear and kernel model fitting, inference,
residual diagnostics, cross-validation and per-row explanations, expressed as
Spark DataFrame jobs. Work that grows with the number of rows runs on executors;
only summaries sized by the number of features reach the driver.
"""

__version__ = "0.1.0"
