"""Batch jobs that combine operators with file I/O, reporting and publishing.

A job's output directory belongs to a single run. It is never overwritten, so each run needs a new
one. Tables that persist across runs are kept in a ``TableStore``.
"""
