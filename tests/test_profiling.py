"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from quarterbook.operators.profiling import PERCENTILES, estimate_distinct_filers
from quarterbook.plans.audits import queries
from tests.compare import collect_rows, run_sql


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for line in run_sql("parsed_lines", data_dir).to_pylist():
        if line["is_expense"] and line["fiscal_year"] and line["closing"] is not None:
            amounts[line["fiscal_year"], line["fiscal_quarter"]].append(line["closing"])

    estimates = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    keys = [
        (*period, percentile)
        for period in sorted(amounts)
        for percentile in PERCENTILES
    ]
    assert sorted(row[:3] for row in estimates) == keys
    for year, quarter, percentile, count, amount in estimates:
        ordered = sorted(amounts[year, quarter])
        min_rank = bisect_left(ordered, amount) + 1
        max_rank = bisect_right(ordered, amount)
        tolerance = 0.002 * count + 1
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_filers_are_counted_once_per_period(spark, data_dir):
    filers = defaultdict(list)
    for line in run_sql("parsed_lines", data_dir).to_pylist():
        year = line["fiscal_year"]
        quarter = line["fiscal_quarter"]
        if line["filer"] and line["code"] and quarter in (1, 2, 3, 4):
            for period in (f"{year}Q{quarter}", str(year), "ALL"):
                filers[line["code"], period].append(line["filer"])

    estimates = collect_rows(queries.approx_distinct_filers(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(filers)
    for code, period, count, estimate in estimates:
        exact = len(set(filers[code, period]))
        assert count == len(filers[code, period])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_filer_estimates_are_accurate_at_high_cardinality(spark):
    lines = spark.range(300_000).select(
        F.pmod("id", 200_000).cast("string").alias("reg_id"),
        F.lit("41").alias("account_code"),
        F.lit("1").alias("closing_amount"),
        F.format_string("%dT2025.csv", F.pmod("id", 3) + 1).alias("source_file"),
    )
    for _, period, _, estimate in collect_rows(estimate_distinct_filers(lines)):
        assert abs(estimate / (100_000 if "Q" in period else 200_000) - 1) < 0.05
