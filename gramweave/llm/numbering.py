"""Gapless row numbers within groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2... within each combination of ``keys``.

    Rows are dealt to buckets by a hash of the first ``order`` column and numbered
    there in the given order; the counts of earlier buckets are added. Only the
    table of counts, one row per group and bucket, is summed up in one place.
    ``df`` is read twice and must give the same rows both times, so pass a written
    table. Rows equal in all ``order`` columns are numbered in any order.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets)))
    counts = placed.groupBy(*keys, "_bucket").count()
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *(F.col(k).alias(f"_{k}") for k in keys),
        F.col("_bucket").alias("_offset_bucket"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("_bucket") == F.col("_offset_bucket")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        placed.withColumn(name, F.row_number().over(within).cast("long") - 1)
        .join(offsets, same)
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_bucket", "_offset_bucket", "_offset", *(f"_{k}" for k in keys))
    )
