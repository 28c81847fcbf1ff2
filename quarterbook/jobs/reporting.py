"""Write a run's operational reports and metrics to ``<output_dir>/reports``."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.filesystem import Folder
from quarterbook.sources.tables import write_table

log = logging.getLogger("quarterbook")


def write_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write and return a report whose size scales with the input, such as skipped files."""
    path = f"{output_dir}/reports/{name}"
    written_df = write_table(df, path)
    log.info("%s: %s", name, path)
    return written_df


def write_metrics(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping[str, object]
) -> None:
    """Log a small set of metrics and write them as JSON."""
    metrics_json = json.dumps(metrics, default=str)
    Folder(spark, output_dir).create(f"reports/{name}.json", metrics_json + "\n")
    log.info("%s: %s", name, metrics_json)
