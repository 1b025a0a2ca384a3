"""Re-keying, term frequencies, inverse document frequencies and TF-IDF weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate
from gramweave.operators.grams import ngram_occurrences


def fail_when(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the job on any row where ``condition`` holds.

    The check lives in a filter so that column pruning cannot drop it.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(condition, F.raise_error(msg)).otherwise(F.lit(True)))


def rekey(
    docs: DataFrame, n: int = 1, token_filter: TokenPredicate | None = None, key: str = "doc_id", label_col: str = "label"
) -> DataFrame:
    """Gram occurrences of labelled documents under their label: one (label, gram) row per occurrence.

    The label sits on the document's row before its grams are taken out, so no table of
    occurrences is joined. A document with grams and no label fails the job.
    """
    occurrences = ngram_occurrences(docs, n, key, token_filter=token_filter, keep=[label_col])
    message = F.concat(F.lit("no label for document "), F.col(key).cast("string"))
    return fail_when(occurrences, F.col(label_col).isNull(), message).select(label_col, "gram")


def term_frequencies(
    occurrences: DataFrame, keys: Sequence[str] = ("doc_id",), value_col: str = "gram"
) -> DataFrame:
    """Raw occurrence count per (key..., gram), not normalised."""
    return occurrences.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("tf"))


def training_size(occurrences: DataFrame) -> DataFrame:
    """Total number of occurrences, one row: n_occurrences."""
    return occurrences.agg(F.count(F.lit(1)).alias("n_occurrences"))


def inverse_document_frequencies(
    tf: DataFrame,
    n_total: Column,
    value_col: str = "gram",
    keys: Sequence[str] = (),
) -> DataFrame:
    """``ln(N / df)`` per gram, where df counts the distinct keys holding the gram.

    ``tf`` has one row per (key, gram) (a term-frequency table), so df is a
    plain count. ``n_total`` is supplied by the caller: documents for ordinary
    IDF, gram occurrences for the classifier. ``keys`` are extra grouping
    columns (independent models).
    """
    df = tf.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log(n_total / F.col("df")))


def weight_terms(
    tf: DataFrame,
    weights: DataFrame,
    value_col: str = "gram",
    weight_col: str = "idf",
) -> DataFrame:
    """Multiply each term count by its term's weight; a missing weight fails."""
    joined = tf.join(weights.select(value_col, weight_col), value_col, "left")
    checked = fail_when(
        joined,
        F.col(weight_col).isNull(),
        F.concat(F.lit("no weight for term "), F.col(value_col)),
    )
    return checked.withColumn("weight", F.col("tf") * F.col(weight_col))
