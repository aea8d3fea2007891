"""Bronze, silver and gold data jobs for a retail bank, on Apache Spark."""

__version__ = "0.1.0"
