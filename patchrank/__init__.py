"""Prioritize software vulnerabilities for patching with Spark."""

__version__ = "0.1.0"
