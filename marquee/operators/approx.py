"""Sketch-based estimates for very large catalogues.

Both sketches are mergeable, so Spark builds them per task and merges one
sketch per group and task after the shuffle; a hot language costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-language estimate.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most about n / accuracy.
QUANTILE_ACCURACY = 10000


def languages_per_era(measures: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct languages per era (HyperLogLog++)."""
    return measures.groupBy("era").agg(
        F.approx_count_distinct("language", rsd).alias("n_languages_est")
    )


def title_length_quantiles(lengths: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile title length per era and language."""
    q = F.percentile_approx("title_length", [0.5, 0.9], accuracy)
    return (
        lengths.groupBy("era", "language")
        .agg(q.alias("_q"))
        .select(
            "era",
            "language",
            F.col("_q")[0].cast("int").alias("title_len_p50"),
            F.col("_q")[1].cast("int").alias("title_len_p90"),
        )
    )


def measure_medians(measures: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median vote and revenue per era and language; NaN left out."""

    def median(name: str) -> F.Column:
        value = F.when(~F.isnan(name), F.col(name))
        return F.percentile_approx(value, 0.5, accuracy)

    return measures.groupBy("era", "language").agg(
        median("vote").alias("vote_median"), median("revenue").alias("revenue_median")
    )
