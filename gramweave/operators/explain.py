"""Why a document got its class: what each of its grams adds to the lead over the runner-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.operators import classifier as nb
from gramweave.operators.ranking import top_k
from gramweave.session import materialize


def gram_contributions(model: nb.NaiveBayesModel, test_docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What every distinct gram of a document says for its best class against the second best.

    Returns (id, prediction, runner_up, gram, n_occurrences, contribution). A contribution is the
    gram's count times the difference of the two log-likelihoods, where a class that never saw
    the gram counts with its unseen value. A document's contributions add up to the
    difference of its two scores without priors. Documents without a gram, and models with
    a single candidate class, give no rows.
    """
    counts = nb.test_term_counts(nb.test_grams(model, test_docs, id_col, text_col), id_col)
    margins = nb.score_margin(nb.document_scores(model, counts, id_col), id_col).where("runner_up is not null")
    unseen = model.candidates().select(nb.LABEL, "unseen_loglik")
    first, second = (
        unseen.select(F.col(nb.LABEL).alias(place), F.col("unseen_loglik").alias(f"_unseen_{place}")) for place in ("prediction", "runner_up")
    )
    if model.small_classes:
        first, second = F.broadcast(first), F.broadcast(second)
    # Few rows, which three stages use: one for each document.
    ranked = materialize(
        margins.select(id_col, "prediction", "runner_up").join(first, "prediction").join(second, "runner_up")
    )
    known = counts.join(nb.likelihood_maps(model), nb.GRAM, "left").join(ranked, id_col)

    def loglik(place: str):
        return F.coalesce(F.element_at("seen_by", F.struct(F.col(place).alias(nb.LABEL))), f"_unseen_{place}")

    lead = F.col("x") * (loglik("prediction") - loglik("runner_up"))
    return known.select(id_col, "prediction", "runner_up", nb.GRAM, F.col("x").alias("n_occurrences"), lead.alias("contribution"))


def explain_predictions(
    model: nb.NaiveBayesModel, test_docs: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` grams of each document that spoke most for its class, ranked from 1.

    Contributions are rounded to 9 decimals; equal ones rank by gram.
    """
    rows = gram_contributions(model, test_docs, id_col, text_col)
    # Adding 0 turns -0.0 into 0.0.
    rows = rows.withColumn("contribution", F.round("contribution", 9) + F.lit(0.0))
    ranked = top_k(rows, [id_col], [F.desc("contribution"), F.asc(nb.GRAM)], k, salt=nb.GRAM)
    return ranked.select(id_col, "prediction", "runner_up", "rank", nb.GRAM, "n_occurrences", "contribution")
