"""Spark jobs that turn ADS-B recordings into ``aircraft.json`` documents, tables and reports."""

__version__ = "0.1.0"
