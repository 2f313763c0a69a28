"""Models built from stock ``pyspark.ml`` estimators."""
