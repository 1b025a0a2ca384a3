"""Language classification of the ``documents`` table.

Documents with ``doc_id % 5 = 0`` are held out for testing; the others with a
known ``lang`` are the training rows. These jobs train the classifier on the
training rows and inspect, apply and evaluate it on the held-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramweave.operators import classifier as nb
from gramweave.operators import evaluation as ev
from gramweave.operators import grams as gr
from gramweave.operators import weighting as wt
from gramweave.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")


def training_rows(docs: DataFrame) -> DataFrame:
    """Training split: doc_id % 5 <> 0 with a known lang, the lang as label."""
    return docs.where((F.col("doc_id") % 5 != 0) & F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").alias("label"), "text"
    )


def test_rows(docs: DataFrame) -> DataFrame:
    """Held-out split: doc_id % 5 = 0."""
    return docs.where(F.col("doc_id") % 5 == 0).select("doc_id", "text", "lang")


def language_model(
    spark: SparkSession, tables_dir: str, n: int = 1, alpha=1.0, vsize: float | None = None
) -> nb.NaiveBayesModel:
    return nb.fit(training_rows(documents(spark, tables_dir)), n=n, alpha=alpha, vsize=vsize)


def _predict(spark, tables_dir, n=1, prior="raw") -> DataFrame:
    docs = documents(spark, tables_dir)
    # Grams of several words are long, and most occur once: their 64-bit hashes do for telling them apart.
    model = nb.fit(training_rows(docs), n=n, hashed=n > 2)
    return nb.predict(model, test_rows(docs), prior=prior)


def predict_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every held-out document from a unigram model: (doc_id, prediction)."""
    return _predict(spark, tables_dir, n=1)


def predict_lang_bigram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of held-out documents from a bigram model (V = 256^2)."""
    return _predict(spark, tables_dir, n=2)


def predict_lang_trigram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of held-out documents from a trigram model (V = 256^3)."""
    return _predict(spark, tables_dir, n=3)


def predict_log_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram language prediction adding the log of each class prior."""
    return _predict(spark, tables_dir, n=1, prior="log")


def fit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language summary of the unigram model: docs, prior, grams, totals, unseen value."""
    m = language_model(spark, tables_dir)
    return m.classes.select(
        "label", "n_docs", "prior", "n_grams", "total_tf", "total_weight", "unseen_loglik"
    )


def _held_out(spark, tables_dir):
    docs = documents(spark, tables_dir)
    model = nb.fit(training_rows(docs))
    return docs, model, test_rows(docs)


def count_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions equal to the document's lang, one row: matches."""
    docs, model, test = _held_out(spark, tables_dir)
    pred = nb.predict(model, test)
    return ev.count_matches(pred, docs.select("doc_id", F.col("lang").alias("label")))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """matches, total predictions and accuracy of the held-out language predictions."""
    docs, model, test = _held_out(spark, tables_dir)
    pred = nb.predict(model, test)
    return ev.accuracy(pred, docs.select("doc_id", F.col("lang").alias("label")))


def candidate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out document with a token, paired with every predictable lang."""
    _, model, test = _held_out(spark, tables_dir)
    return nb.candidate_classes(model, test)


def lookup_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per held-out (document, gram, lang): trained loglik or the lang's unseen value."""
    _, model, test = _held_out(spark, tables_dir)
    return nb.lookup_likelihood(model, test)


def class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed log-likelihood of each held-out document under each lang, before the prior."""
    _, model, test = _held_out(spark, tables_dir)
    return nb.class_scores(model, test)


def add_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """class_scores plus each lang's raw prior, once per (document, lang)."""
    _, model, test = _held_out(spark, tables_dir)
    return nb.add_prior(model, nb.class_scores(model, test))


def best_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top lang per held-out document picked from the add_prior scores."""
    _, model, test = _held_out(spark, tables_dir)
    return nb.best_class(nb.add_prior(model, nb.class_scores(model, test)))


def score_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner, runner-up and their score margin for every predicted held-out document."""
    _, model, test = _held_out(spark, tables_dir)
    return nb.score_margin(nb.add_prior(model, nb.class_scores(model, test)))


def unseen_gram_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each held-out document's gram occurrences that no training lang saw."""
    _, model, test = _held_out(spark, tables_dir)
    counts = nb.test_term_counts(nb.test_grams(model, test))
    docs = nb.predictable_documents(counts)
    vocab = model.grams.select("gram").distinct()
    seen = counts.join(vocab, "gram", "left_semi").groupBy("doc_id").agg(
        F.sum("x").alias("n_seen")
    )
    j = docs.select("doc_id", F.col("m").alias("n_grams")).join(seen, "doc_id", "left")
    n_unseen = F.col("n_grams") - F.coalesce(F.col("n_seen"), F.lit(0))
    return j.select(
        "doc_id",
        "n_grams",
        n_unseen.cast("bigint").alias("n_unseen"),
        (n_unseen / F.col("n_grams")).alias("unseen_share"),
    )


def likelihoods_log(spark: SparkSession, tables_dir: str, alpha: float = 1.0, vsize: float = 256.0) -> DataFrame:
    """Smoothed log-likelihood of every (lang, gram) plus each lang's unseen value."""
    nb.check_params(1, alpha, log=True)
    train = training_rows(documents(spark, tables_dir))
    tf = nb.class_term_counts(train, 1)
    w = nb.class_weights(tf)
    totals = nb.class_totals(w)
    out = nb.smoothed_likelihoods(w, totals, alpha, vsize, log=True, small=nb.few_classes(train))
    return out.select("label", "gram", "weight", "total_weight", "loglik", "unseen_loglik")


def likelihoods_plain(spark: SparkSession, tables_dir: str, alpha: float = 0.0, vsize: float = 256.0) -> DataFrame:
    """Smoothed likelihoods as plain probabilities; alpha = 0 is allowed."""
    nb.check_params(1, alpha, log=False)
    train = training_rows(documents(spark, tables_dir))
    tf = nb.class_term_counts(train, 1)
    w = nb.class_weights(tf)
    totals = nb.class_totals(w)
    out = nb.smoothed_likelihoods(w, totals, alpha, vsize, log=False, small=nb.few_classes(train))
    return out.select("label", "gram", "weight", "total_weight", "p", "unseen_p")


def idf_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse class frequency as the classifier uses it: ln(N / df), N in occurrences, df in langs."""
    tf = nb.class_term_counts(training_rows(documents(spark, tables_dir)), 1)
    return nb.class_weights(tf).select(
        "gram", "df", F.log(F.col("n_occ") / F.col("df")).alias("idf")
    ).dropDuplicates(["gram"])


def idf_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary IDF over documents: ln(N / df), N all document rows, df documents holding the gram."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tf = wt.term_frequencies(gr.ngram_occurrences(docs, 1))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    return wt.inverse_document_frequencies(tf, n_docs)


def weight_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every (document, gram): tf * ln(N / df)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tf = wt.term_frequencies(gr.ngram_occurrences(docs, 1))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    idf = wt.inverse_document_frequencies(tf, n_docs)
    return wt.weight_terms(tf, idf).select("doc_id", "gram", "tf", "idf", "weight")


def term_frequencies(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Raw count of every n-gram in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return wt.term_frequencies(gr.ngram_occurrences(docs, n))


def training_size(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Total gram occurrences over the training rows (the classifier's N)."""
    nb.check_params(n, 1.0)
    train = training_rows(documents(spark, tables_dir))
    g = gr.with_grams(gr.spread(train), n)
    return g.agg(F.coalesce(F.sum(F.size("grams")), F.lit(0)).cast("bigint").alias("n_occurrences")).select(
        F.lit(n).cast("bigint").alias("n"), "n_occurrences"
    )


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every document: (doc_id, pos, token)."""
    return gr.tokenize(read_table(spark, tables_dir, "documents"))


def ngrams(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every n-gram window of every document: (doc_id, pos, gram)."""
    return gr.ngrams(read_table(spark, tables_dir, "documents"), n)


def rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram occurrences of labelled documents re-keyed to their quality label."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
    return wt.rekey(docs)


def _binary(spark, tables_dir, label: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label"))
    label_map = labels.where((F.col("doc_id") % 5 != 0) & F.col("label").isNotNull())
    train = docs.join(label_map, "doc_id")
    test = docs.where(F.col("doc_id") % 5 == 0).join(labels.select("doc_id"), "doc_id", "left_semi")
    model = nb.fit(train, label_map)
    return nb.predict(model, test)


def predict_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary quality of held-out labelled documents from a unigram model."""
    return _binary(spark, tables_dir, "quality")


def predict_toxic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary toxicity of held-out labelled documents from a unigram model."""
    return _binary(spark, tables_dir, "toxic")


def write_predictions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Save the held-out language predictions as one JSON object; return its entries read back."""
    from gramweave.session import materialize, scratch_path
    from gramweave.sources import sinks

    pred = materialize(predict_lang(spark, tables_dir))
    path = output_path or scratch_path(spark, "predictions")
    sinks.write_prediction_object(pred, path)
    return sinks.read_prediction_object(spark, path)
