"""flowmart: PySpark jobs for origin-destination migration statistics."""

__version__ = "0.1.0"
