"""Queries that serve search and lookup requests in bulk."""
