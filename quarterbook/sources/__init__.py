"""Readers and writers for raw files, archives, workbooks, staging files and stored tables."""
