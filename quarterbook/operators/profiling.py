"""Profile the raw ledger: keyword coverage and the distribution of amounts and filers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.amounts import brazilian_amount, sum_or_zero
from quarterbook.functions.periods import is_calendar_quarter
from quarterbook.operators.accounts import dated_lines, filed_lines
from quarterbook.operators.ledger import EXPENSE_KEYWORDS, is_expense
from quarterbook.operators.relational import lookup_join
from quarterbook.schemas import MONEY, PERIOD
from quarterbook.session import materialize

PERCENTILES = (1, 25, 50, 75, 95, 99)

# Amounts below this have at most 15 digits and round-trip through a double without precision loss.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def keyword_coverage(
    lines: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS
) -> DataFrame:
    """Count each account's keyword matches and the lines missed because of a circumflex."""
    description = F.col("description")
    matches = F.col("matches")
    has_accent = description.contains("Ê") | description.contains("ê")
    matches_unaccented = is_expense(
        F.regexp_replace(description, "[Êê]", "E"), keywords
    )
    matched_amount = F.when(matches, brazilian_amount("closing_amount"))
    return (
        lines.withColumn("matches", is_expense(description, keywords))
        .groupBy(F.coalesce(F.trim("account_code"), F.lit("")).alias("account_code"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(matches).alias("matched_lines"),
            F.count_if(~matches & has_accent & matches_unaccented).alias(
                "accent_missed_lines"
            ),
            sum_or_zero(matched_amount).alias("matched_amount"),
        )
    )


def amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of expense line amounts per quarter, with rank error <= 1/accuracy.

    The sketch stores doubles. In the rare case that an estimate is too large for a double to
    preserve cent precision, a second pass looks up the original decimal amount.
    """
    amounts = dated_lines(lines.filter(is_expense())).select(
        *PERIOD, brazilian_amount("closing_amount").alias("amount")
    )
    as_double = F.col("amount").cast("double")
    approx_percentiles = F.percentile_approx(
        as_double, [p / 100 for p in percentiles], accuracy
    )
    estimates = materialize(
        amounts.groupBy(*PERIOD)
        .agg(
            F.count("amount").alias("line_count"), approx_percentiles.alias("estimates")
        )
        .select(
            *PERIOD, "line_count", F.posexplode("estimates").alias("place", "estimate")
        )
        .withColumn("percentile_no", F.get(F.lit(list(percentiles)), F.col("place")))
    )
    columns = (*PERIOD, "percentile_no", "line_count")
    is_exact = F.abs("estimate") < _MAX_EXACT_DOUBLE_AMOUNT
    as_money = F.col("estimate").cast(MONEY).alias("amount")
    exact = estimates.filter(is_exact).select(*columns, as_money)
    inexact = estimates.filter(~is_exact)
    if inexact.isEmpty():
        return exact
    keyed_amounts = amounts.withColumn("estimate", as_double)
    matched = lookup_join(keyed_amounts, inexact, [*PERIOD, "estimate"], "inner")
    return exact.unionByName(
        matched.groupBy(*columns).agg(F.min("amount").alias("amount"))
    )


def estimate_distinct_filers(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate each account's distinct filer count per quarter, per year and overall.

    Only quarterly HyperLogLog sketches are built from the ledger; they are merged for the yearly
    and overall counts. The default precision gives a standard error of 0.8 percent.
    """
    year = F.lpad(F.col("fiscal_year").cast("string"), 4, "0")
    time_spans = F.array(F.concat_ws("Q", year, "fiscal_quarter"), year, F.lit("ALL"))
    return (
        dated_lines(filed_lines(lines))
        .filter(F.col("account_code").isNotNull() & is_calendar_quarter())
        .groupBy("account_code", *PERIOD)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("reg_id", precision).alias("sketch"),
        )
        .withColumn("time_span", F.explode(time_spans))
        .groupBy("account_code", "time_span")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("filers"),
        )
    )


def find_frequent_descriptions(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return descriptions found on at least ``min_share`` of the lines that have one.

    Descriptions repeat so often that an exact count with partial aggregation costs no more than
    a heavy-hitter sketch would.
    """
    counts = (
        lines.select(F.trim("description").alias("description"))
        .filter(F.col("description") != "")
        .groupBy("description")
        .agg(F.count("*").alias("line_estimate"))
    )
    total_count = counts.agg(F.sum("line_estimate")).scalar()
    frequent = counts.filter(F.col("line_estimate") / total_count >= min_share)
    return frequent.withColumn("is_expense", is_expense())
