"""Queries that plan downloads from stored directory listings."""
