"""Daily demand analysis and forecasting for retail chains, on Apache Spark."""

__version__ = "0.1.0"
