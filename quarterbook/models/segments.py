"""Provider segmentation using k-means on expense size and volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.models.fitting import MAX_ITERATIONS, require_convergence
from quarterbook.models.trends import MIN_PERIODS, compute_run_rates
from quarterbook.session import materialize

FEATURES = ("size_score", "volatility")

# A standard deviation below this is floating-point noise, which standardisation must not amplify.
_VARIATION_EPSILON = 1e-12


def segment_providers(
    expenses: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each provider's features and ``segment_no``, numbered from 1 by ascending mean size."""
    providers = materialize(
        compute_run_rates(expenses)
        .groupBy("tax_id")
        .agg(
            F.avg("rate").alias("size_score"),
            F.stddev_samp("rate").alias("volatility"),
            F.count("*").alias("periods"),
        )
        .filter(F.col("periods") >= MIN_PERIODS)
        .drop("periods")
    )
    feature_stats = providers.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c)) for c in FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return providers.withColumn("segment_no", F.lit(1))
    scaled = [
        (F.col(name) - mean) / stddev if stddev > _VARIATION_EPSILON else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    points = providers.withColumn("features", array_to_vector(F.array(*scaled)))
    estimator = KMeans(
        k=num_segments, seed=seed, initSteps=5, maxIter=MAX_ITERATIONS, tol=0.005
    )
    model = estimator.fit(points)
    require_convergence(model.summary.numIter, "segment")
    clustered = model.transform(points)
    sizes = (
        clustered.groupBy("prediction")
        .agg(F.avg("size_score").alias("size"))
        .take(num_segments)
    )
    clusters_by_size = [
        row["prediction"] for row in sorted(sizes, key=lambda row: row[::-1])
    ]
    segment_no = F.array_position(F.lit(clusters_by_size), F.col("prediction")).cast(
        "int"
    )
    return clustered.select(*providers.columns, segment_no.alias("segment_no"))


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the feature means and provider count for each segment."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment_no").agg(
        *means, F.count("*").alias("provider_count")
    )
