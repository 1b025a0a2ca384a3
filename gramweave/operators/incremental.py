"""Updating a trained model with newly delivered training documents.

A model's counts are kept next to it: per-document gram counts, the label
each document was counted under, and the class counts. An update
tokenises only the documents not counted before, moves the counts of
documents whose label changed, and refits the weights from the class
counts. Since N and df are global, every model row is recomputed, but no
earlier document is read or tokenised again, and the result equals a full
refit on all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate
from gramweave.operators import classifier as nb
from gramweave.operators.grams import spread
from gramweave.session import materialize


@dataclass
class TrainingCounts:
    doc_counts: DataFrame  # doc_id, gram, tf: every counted training document
    doc_labels: DataFrame  # doc_id, label: the label each document is counted under
    class_tf: DataFrame  # label, gram, tf
    label_map: DataFrame  # doc_id, label: the priors' label map
    n: int = 1
    token_filter: TokenPredicate | None = None


def _document_counts(docs: DataFrame, n: int, token_filter: TokenPredicate | None) -> DataFrame:
    g = nb.keyed_grams(spread(docs.select("doc_id", "text")), n, "text", token_filter)
    occ = g.select("doc_id", F.explode_outer("grams").alias("gram")).where(F.col("gram").isNotNull())
    return occ.groupBy("doc_id", "gram").agg(F.count(F.lit(1)).alias("tf"))


def training_counts(
    train_docs: DataFrame,
    label_map: DataFrame,
    n: int = 1,
    token_filter: TokenPredicate | None = None,
) -> TrainingCounts:
    """Counts of a first training set: train_docs (doc_id, label, text), label_map (doc_id, label)."""
    nb.check_params(n, 1.0)
    train_docs = materialize(train_docs.select("doc_id", "label", "text"))  # read twice
    doc_counts = materialize(_document_counts(train_docs, n, token_filter))
    doc_labels = materialize(train_docs.select("doc_id", "label"))
    class_tf = materialize(
        doc_counts.join(doc_labels, "doc_id").groupBy("label", "gram").agg(F.sum("tf").alias("tf"))
    )
    return TrainingCounts(doc_counts, doc_labels, class_tf, label_map, n, token_filter)


def add_training(state: TrainingCounts, docs: DataFrame, label_map: DataFrame) -> TrainingCounts:
    """Fold in a delivery.

    ``docs`` (doc_id, text) are the documents of the training names now
    known, old or new; ``label_map`` (doc_id, label) is the label map over
    all deliveries, where a later line has already decided repeated names.
    Documents already counted are not tokenised again; adding the same
    delivery twice changes nothing.
    """
    labelled = label_map.where(F.col("label").isNotNull())
    fresh = (
        docs.join(state.doc_labels.select("doc_id"), "doc_id", "left_anti")
        .join(labelled, "doc_id")
        .select("doc_id", "label", "text")
    )
    fresh = materialize(fresh)  # read three times
    fresh_counts = materialize(_document_counts(fresh, state.n, state.token_filter))
    moved = (
        state.doc_labels.join(label_map.select("doc_id", F.col("label").alias("_new")), "doc_id", "left")
        .where(~F.col("label").eqNullSafe(F.col("_new")))
    )
    moved_counts = state.doc_counts.join(moved, "doc_id")
    delta = (
        fresh_counts.join(fresh.select("doc_id", "label"), "doc_id").select("label", "gram", "tf")
        .unionByName(moved_counts.select("label", "gram", (-F.col("tf")).alias("tf")))
        .unionByName(
            moved_counts.where(F.col("_new").isNotNull()).select(
                F.col("_new").alias("label"), "gram", "tf"
            )
        )
    )
    class_tf = materialize(
        state.class_tf.unionByName(delta)
        .groupBy("label", "gram")
        .agg(F.sum("tf").alias("tf"))
        .where(F.col("tf") != 0)
    )
    kept = state.doc_labels.join(
        label_map.select("doc_id", F.col("label").alias("_new")), "doc_id", "left"
    ).where(F.col("_new").isNotNull()).select("doc_id", F.col("_new").alias("label"))
    doc_labels = materialize(kept.unionByName(fresh.select("doc_id", "label")))
    # A document that lost its label is forgotten, so it counts as new if a label returns.
    known = state.doc_counts.join(kept.select("doc_id"), "doc_id", "left_semi")
    doc_counts = materialize(known.unionByName(fresh_counts))
    return TrainingCounts(doc_counts, doc_labels, class_tf, label_map, state.n, state.token_filter)


def model_from_counts(
    state: TrainingCounts, alpha: float = 1.0, vsize: float | None = None
) -> nb.NaiveBayesModel:
    """The model the counts give: weights, smoothing and priors recomputed."""
    return nb.fit_counts(
        state.class_tf,
        state.label_map.select("label"),
        n=state.n,
        alpha=alpha,
        vsize=vsize,
        token_filter=state.token_filter,
    )
