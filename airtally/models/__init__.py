"""Customer-level models trained with Spark's distributed estimators."""
