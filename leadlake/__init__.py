"""Spark jobs that turn web-form submissions into lead tables and the reports built on them."""

__version__ = "0.2.0"
