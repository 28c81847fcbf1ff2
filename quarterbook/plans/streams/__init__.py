"""Queries that backfill the incremental jobs from stored tables."""
