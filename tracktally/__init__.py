"""Count tracked objects on Apache Spark, and monitor and retrain the underlying classifier."""

__version__ = "0.1.0"
