"""Queries that report on the published warehouse."""
