"""Regression models fitted as Spark aggregations; only k-by-k systems reach the driver."""
