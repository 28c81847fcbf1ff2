"""Queries that run the batch stages, individually and end to end."""
