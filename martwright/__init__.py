"""Dimensional warehouse jobs for PySpark: star schemas, snapshots, slowly changing dimensions and quality checks."""

__version__ = "0.1.0"
