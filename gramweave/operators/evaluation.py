"""Scoring predictions against expected labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_matches(
    predicted: DataFrame,
    expected: DataFrame,
    id_col: str = "doc_id",
    predicted_col: str = "prediction",
    expected_col: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Keys of ``predicted`` whose value equals ``expected``'s value for the key.

    A key missing from ``expected`` is a mismatch, keys only in ``expected``
    are ignored, and two nulls match. ``expected`` must hold one row per key
    (per ``by`` group).
    """
    p = predicted.select(*by, id_col, F.col(predicted_col).alias("_p"))
    e = expected.select(*by, id_col, F.col(expected_col).alias("_e"))
    return _matches(p, e, id_col, by).select(*by, F.col("matches").cast("bigint"))


def _matches(p: DataFrame, e: DataFrame, id_col: str, by: Sequence[str]) -> DataFrame:
    flagged = p.join(e.withColumn("_present", F.lit(True)), [*by, id_col], "left")
    hit = F.col("_present").isNotNull() & F.col("_p").eqNullSafe(F.col("_e"))
    agg = flagged.groupBy(*by).agg(
        F.count_if(hit).alias("matches"), F.count(F.lit(1)).alias("total")
    )
    return agg


def accuracy(
    predicted: DataFrame,
    expected: DataFrame,
    id_col: str = "doc_id",
    predicted_col: str = "prediction",
    expected_col: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """matches, total (the number of predictions) and matches / total (null when total is 0).

    Without ``by`` the result is always one row, also for no predictions.
    """
    p = predicted.select(*by, id_col, F.col(predicted_col).alias("_p"))
    e = expected.select(*by, id_col, F.col(expected_col).alias("_e"))
    agg = _matches(p, e, id_col, by)
    return agg.select(
        *by,
        F.col("matches").cast("bigint").alias("matches"),
        F.col("total").cast("bigint").alias("total"),
        F.try_divide(F.col("matches").cast("double"), F.col("total")).alias("accuracy"),
    )


def confusion_matrix(
    predicted: DataFrame,
    expected: DataFrame,
    id_col: str = "doc_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count of predicted names per (expected, predicted); expected is null when unknown."""
    j = predicted.join(expected.select(*by, id_col, F.col("label").alias("expected")), [*by, id_col], "left")
    return j.groupBy(*by, "expected", F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def precision_recall(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per label: tp, fp, fn, precision, recall and F1 from a confusion table.

    Every label that occurs as expected or predicted gets a row. A null
    expected label counts against the predicted label as a false positive.
    """
    as_pred = confusion.where(F.col("predicted").isNotNull()).select(
        *by,
        F.col("predicted").alias("label"),
        F.when(F.col("expected").eqNullSafe(F.col("predicted")), F.col("n")).otherwise(0).alias("tp"),
        F.when(~F.col("expected").eqNullSafe(F.col("predicted")), F.col("n")).otherwise(0).alias("fp"),
        F.lit(0).cast("bigint").alias("fn"),
    )
    as_exp = confusion.where(F.col("expected").isNotNull()).select(
        *by,
        F.col("expected").alias("label"),
        F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"),
        F.when(~F.col("expected").eqNullSafe(F.col("predicted")), F.col("n")).otherwise(0).alias("fn"),
    )
    agg = as_pred.unionByName(as_exp).groupBy(*by, "label").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(
        *by,
        "label",
        "tp",
        "fp",
        "fn",
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
        F.try_divide((2 * tp).cast("double"), 2 * tp + fp + fn).alias("f1"),
    )
