"""Scores every training document by the model that all other training documents give.

No model is fitted again. Taking a document out changes the counts of its own grams only;
everything else about a class follows from two sums over its grams. With N occurrences, a
class's total weight is ``T = A ln N - B``, where A sums tf and B sums ``tf ln df``. A
document's grams are joined with the gram table once, which gives its gains and what it
adds to B for every class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.operators import classifier as nb
from gramweave.session import materialize


def leave_one_out_scores(model: nb.NaiveBayesModel, train_docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of each class for every training document, by the model without that document.

    ``model`` was fitted on ``train_docs`` (id, label, text), whose labels also count in its label
    map. Returns (id, own, label, score): ``own`` is the document's label. Classes that have no
    gram without the document are no candidates, and documents without a gram give no rows.
    """
    alpha, vsize = float(model.alpha), float(model.vsize)
    n_all = model.training_size.select("n_occurrences").scalar()
    counts = nb.test_term_counts(nb.test_grams(model, train_docs, id_col, text_col), id_col)
    labels = train_docs.select(id_col, F.col(nb.LABEL).alias("own"))
    docs = materialize(nb.predictable_documents(counts, id_col).join(labels, id_col).withColumn("n_left", n_all - F.col("m")))

    # One row per gram, so that documents meet all classes of a gram at once.
    by_gram = model.grams.groupBy(nb.GRAM).agg(
        F.first("df").alias("df"), F.map_from_entries(F.collect_list(F.struct(nb.LABEL, "tf"))).alias("seen_by")
    )
    met = counts.drop("m").join(by_gram, nb.GRAM).join(docs, id_col)
    only_here = F.element_at("seen_by", F.col("own")) == F.col("x")
    met = met.withColumn("df_left", F.col("df") - only_here.cast("int"))
    each = met.select(id_col, "own", "x", "n_left", "df", "df_left", F.explode("seen_by").alias(nb.LABEL, "tf"))
    tf_left = F.col("tf") - F.when(F.col(nb.LABEL) == F.col("own"), F.col("x")).otherwise(0)
    each = each.withColumn("tf_left", tf_left)
    there = F.col("tf_left") > 0
    gain = F.when(there, F.col("x") * F.log1p(F.col("tf_left") * F.log(F.col("n_left") / F.col("df_left")) / alpha)).otherwise(0.0)
    in_b = F.col("tf") * F.log("df") - F.when(there, F.col("tf_left") * F.log("df_left")).otherwise(0.0)
    shared = each.groupBy(id_col, nb.LABEL).agg(F.sum(gain).alias("gain"), F.sum(in_b).alias("less_b"))

    b = model.grams.groupBy(nb.LABEL).agg(F.sum(F.col("tf") * F.log("df")).alias("b"))
    classes = materialize(model.classes.select(nb.LABEL, "n_docs", "total_tf").join(b, nb.LABEL))
    n_labels = model.classes.agg(F.sum("n_docs")).scalar()
    is_own = (F.col(nb.LABEL) == F.col("own")).cast("int")
    pairs = docs.crossJoin(F.broadcast(classes) if model.small_classes else classes).withColumn("tf_left", F.col("total_tf") - is_own * F.col("m")).where("tf_left > 0")
    pairs = pairs.join(shared, [id_col, nb.LABEL], "left")
    total = F.col("tf_left") * F.log("n_left") - F.col("b") + F.coalesce("less_b", F.lit(0.0))
    prior = (F.col("n_docs") - is_own) / (n_labels - 1)
    unseen = F.log(alpha / (total + alpha * vsize))
    score = prior + F.coalesce("gain", F.lit(0.0)) + F.col("m") * unseen
    return pairs.select(id_col, "own", nb.LABEL, score.alias("score"))
