"""Spark ETL for quarterly health-plan financials, from raw filings to a warehouse and reports."""

__version__ = "0.1.0"
