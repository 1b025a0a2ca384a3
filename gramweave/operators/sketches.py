"""Approximate counting with mergeable sketches and bounded heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^14 registers give a relative standard
# error of about 0.8%. Small sets stay in the sketch's exact list mode.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, value: str, by: Sequence[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct ``value`` per group, from an HLL sketch.

    Sketches merge map-side, so each task ships one sketch per group. Below
    a few hundred values the sketch keeps the exact list of value hashes.
    """
    return df.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias("approx_distinct")
    )


def heavy_hitters(
    df: DataFrame, value: str, min_share: float, max_share: float
) -> DataFrame:
    """Values whose count is at least ``min_share`` of all rows; none under ``max_share``.

    Counts are aggregated map-side (a task ships at most one row per distinct
    value), so the count is exact; the cut sits half way between the two
    shares, which meets both bounds with a count error of zero.
    """
    if not 0 < max_share <= min_share:
        raise ValueError("need 0 < max_share <= min_share")
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    cut = (min_share + max_share) / 2
    return counts.where(F.col("est_count") >= total * F.lit(cut))
