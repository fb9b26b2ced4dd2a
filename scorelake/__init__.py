"""Spark pipelines that turn logged football feed responses into tables, reports and ratings."""

__version__ = "0.1.0"
