"""Queries that load, merge and publish warehouse tables."""
