"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into for the first ranking pass.
SALT_BUCKETS = 64


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: str,
    buckets: int = SALT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every ``by`` group under ``order``, numbered from 1.

    ``order`` must be a total order within a group (end it with a unique
    column). Ranking runs twice: first within (group, hash of ``salt``)
    buckets, then within the group over the at most ``k * buckets``
    survivors. A group holding most of the rows is thus ranked by many
    tasks, and the second window stays small whatever the group's size.
    The result equals one window over each whole group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    bucket = F.pmod(F.xxhash64(F.col(salt)), F.lit(buckets))
    first = Window.partitionBy(*by, bucket).orderBy(*order)
    survivors = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    second = Window.partitionBy(*by).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(second)).where(F.col(rank_col) <= k)
