"""Queries that fit models and link related providers."""
