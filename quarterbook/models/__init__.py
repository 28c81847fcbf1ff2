"""Statistical models of providers and their filings, fitted on Spark."""
