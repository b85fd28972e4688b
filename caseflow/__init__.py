"""Spark jobs for working-time analytics on permit and case workflow logs."""

__version__ = "0.1.0"
