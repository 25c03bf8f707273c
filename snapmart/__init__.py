"""Spark jobs that turn daily snapshots of software repositories into marts and reports."""

__version__ = "0.1.0"
