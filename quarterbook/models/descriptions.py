"""Classification of account descriptions as medical claims, using account codes as labels.

The model is naive Bayes over unigrams and bigrams. It consists only of counts, so a description
can be excluded from its own training data by subtracting its counts. This gives leave-one-out
predictions for all descriptions in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import blank_to_null
from quarterbook.operators.accounts import CLAIMS_ACCOUNT
from quarterbook.operators.ledger import is_expense
from quarterbook.operators.relational import lookup_join
from quarterbook.session import materialize

# Portuguese accented letters and their ASCII equivalents; filers often omit accents.
ACCENTED_LETTERS = "áàâãéêíóôõúüç"
PLAIN_LETTERS = "aaaaeeiooouuc"

# Smoothing pseudo-count per term, split by the class prior, so that rare terms do not dominate.
PRIOR_WEIGHT = 4.0


def classify_descriptions(lines: DataFrame) -> DataFrame:
    """Return each distinct description's code-based label, keyword match and model prediction."""
    descriptions = materialize(_label_descriptions(lines))
    is_claim = F.col("is_claim")
    num_claims, num_others = descriptions.agg(
        F.count_if(is_claim), F.count_if(~is_claim)
    ).first()
    own_claim, own_other = (
        is_claim.eqNullSafe(label).cast("int") for label in (True, False)
    )
    prior = (num_claims - own_claim + 1) / (
        num_claims + num_others - own_claim - own_other + 2
    )

    terms = descriptions.select(
        "wording_id",
        "is_claim",
        F.explode(_extract_terms(F.col("description"))).alias("term"),
    )
    term_counts = terms.groupBy("term").agg(
        F.count_if(is_claim).alias("claims"), F.count_if(~is_claim).alias("others")
    )
    claim_log_score = F.log1p((F.col("claims") - own_claim) / (prior * PRIOR_WEIGHT))
    other_log_score = F.log1p(
        (F.col("others") - own_other) / ((1 - prior) * PRIOR_WEIGHT)
    )
    log_likelihood_ratios = (
        lookup_join(terms, term_counts, "term")
        .groupBy("wording_id")
        .agg(F.sum(claim_log_score - other_log_score).alias("evidence"))
    )
    log_odds = F.ln(prior / (1 - prior)) + F.zeroifnull("evidence")
    return descriptions.join(log_likelihood_ratios, "wording_id", "left").select(
        "description",
        "coded_lines",
        "is_claim",
        is_expense().alias("keyword_match"),
        (log_odds > 0).alias("predicted_claim"),
    )


def compute_accuracies(classified: DataFrame) -> dict[str, float | None]:
    """Compute the accuracy of the model and of keyword matching on labelled descriptions."""
    is_claim = F.col("is_claim")
    metrics = classified.agg(
        F.count(is_claim).alias("labelled_wordings"),
        F.avg((F.col("predicted_claim") == is_claim).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("keyword_match") == is_claim).cast("int")).alias(
            "keyword_accuracy"
        ),
    )
    return metrics.first().asDict()


def _label_descriptions(lines: DataFrame) -> DataFrame:
    num_coded = F.count("code")
    mostly_claims = F.count_if(F.col("code").startswith(CLAIMS_ACCOUNT)) * 2 > num_coded
    return (
        lines.withColumn("description", F.trim("description"))
        .withColumn("code", blank_to_null("account_code"))
        .filter(F.col("description") != "")
        .groupBy("description")
        .agg(
            num_coded.alias("coded_lines"),
            F.when(num_coded > 0, mostly_claims).alias("is_claim"),
        )
        .withColumn("wording_id", F.sha2("description", 256))
    )


def _extract_terms(description: Column) -> Column:
    unaccented = F.translate(F.lower(description), ACCENTED_LETTERS, PLAIN_LETTERS)
    normalized = F.regexp_replace(unaccented, r"\P{L}+", " ")
    unigrams = F.regexp_extract_all(normalized, F.lit("[^ ]+"), 0)
    bigrams = F.regexp_extract_all(
        normalized, F.lit("(?<![^ ])(?=([^ ]++ [^ ]++))."), 1
    )
    return F.array_union(unigrams, bigrams)
