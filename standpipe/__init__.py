"""Spark jobs for water-access field surveys: cleaning, audit, reports and repair tracking."""

__version__ = "0.3.0"
