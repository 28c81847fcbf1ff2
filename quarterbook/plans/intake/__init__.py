"""Queries that read raw archives, ledger files and registry files."""
