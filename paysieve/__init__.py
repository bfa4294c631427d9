"""Payment-fraud training, scoring and monitoring on Apache Spark."""

__version__ = "0.1.0"
