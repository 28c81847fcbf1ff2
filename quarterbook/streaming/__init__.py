"""Incremental jobs on Structured Streaming.

Each job takes a streaming DataFrame and a ``TableStore``, processes the available data, and stops;
the next call resumes from the checkpoint. Filings arrive up to a year late and must still be
counted, so no job sets a watermark. State that grows with the ledger is stored in Parquet tables,
and Spark's state store holds at most one row per provider.
"""
