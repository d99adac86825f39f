"""Air-quality cohorts, satellite features and models on Apache Spark."""

__version__ = "0.1.0"
