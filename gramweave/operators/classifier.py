"""Smoothed multinomial Naive Bayes over TF-IDF-weighted n-grams.

The model differs from the textbook one in ways that change its numbers, and
those are kept on purpose:

* ``N`` in the IDF is the number of training gram *occurrences*, and ``df``
  counts *classes* that contain a gram, because documents are re-keyed to
  their label before IDF is taken: ``w(c, g) = tf(c, g) * ln(N / df(g))``.
* smoothing is additive over the weights: ``loglik(c, g) = ln((w + alpha) /
  (T(c) + alpha * V))`` with ``T(c)`` the class's total weight and ``V`` an
  assumed vocabulary size (``256 ** n`` by default, one byte per token);
  grams a class never saw cost ``unseen(c) = ln(alpha / (T(c) + alpha * V))``.
* the prior added to a score is the class's plain share of the label map,
  not its logarithm (``prior="log"`` selects the logarithm);
* test documents use raw gram counts, with no IDF; exact ties go to the
  smallest label; documents with no gram get no prediction, and classes with
  no gram are never predicted although they count in the priors.

All tables are DataFrames. ``keys`` are extra grouping columns, so one job can
train independent models side by side (one per fold, per n or per alpha).

Scoring uses the identity ``loglik(c, g) - unseen(c) = ln(1 + w(c, g) /
alpha)``: a document's score is ``prior(c) + m * unseen(c)`` plus a
non-negative gain over the grams it shares with the class, where ``m`` is its
number of gram occurrences. Only shared grams are joined, and the classes a
document shares nothing with are covered by the best "no shared gram" score
for its ``m``, computed once per distinct ``m``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate, gram_array, keep_tokens, tokens
from gramweave.operators.grams import spread, with_grams
from gramweave.operators.hex_grams import count_hex_grams, countable
from gramweave.operators.weighting import fail_when
from gramweave.session import materialize

LABEL = "label"
GRAM = "gram"

# Per-class tables (priors, totals, unseen values) are broadcast to the
# tasks holding the gram rows when the model has at most this many
# (model, class) pairs; larger models join them with a shuffle instead.
MAX_BROADCAST_CLASSES = 100_000

# With at most this many labels, a gram is counted for all of them in one row.
MAX_LABELS_ABREAST = 32

# So many rows of a gram table, those of its most frequent grams, are broadcast to the documents.
MAX_BROADCAST_GRAMS = 200_000


def check_params(n: int | Sequence[int], alpha: float | Sequence[float], log: bool = True) -> None:
    """Reject settings that cannot train: n < 1, or alpha <= 0 with logarithms."""
    for k in [n] if isinstance(n, int) else list(n):
        if not isinstance(k, int) or k < 1:
            raise ValueError(f"n must be an integer >= 1, got {k!r}")
    alphas = list(alpha) if isinstance(alpha, (list, tuple)) else [alpha]
    for a in alphas:
        if a is None or a < 0 or (log and a == 0):
            bound = "> 0" if log else ">= 0"
            raise ValueError(f"alpha must be {bound}, got {a!r}")


def default_vsize(n: int) -> float:
    """Assumed vocabulary size: 256 possible bytes per token, ``256 ** n``."""
    return float(256**n)


def _small(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def few_classes(label_map: DataFrame, keys: Sequence[str] = ()) -> bool:
    """Whether the (model, label) pairs of a label map are few enough to broadcast.

    Counts distinct pairs over the label map only, which holds no text.
    """
    return label_map.select(*keys, LABEL).distinct().count() <= MAX_BROADCAST_CLASSES


def _with_total(
    df: DataFrame, keys: Sequence[str], value: str, out: str, small: bool = False
) -> DataFrame:
    """Attach the sum of ``value`` over each key group (the whole table when no keys).

    With keys there is one total per model. ``small`` says the number of
    models is known to be small, and the totals are then broadcast rather
    than joined on a key with few values (which would leave most tasks idle).
    """
    if keys:
        totals = df.groupBy(*keys).agg(F.sum(value).alias(out))
        return df.join(_small(totals, small), list(keys))
    return df.withColumn(out, df.agg(F.sum(value)).scalar())


def keyed_grams(
    docs: DataFrame,
    n: int | Sequence[int],
    text_col: str = "text",
    token_filter: TokenPredicate | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Add a ``grams`` array; for a list of sizes, one row per size with an ``n`` column.

    The text is tokenised once per document whichever sizes are asked for. With ``hashed``, a
    gram is given as its 64-bit hash.
    """

    def coded(grams: Column | str) -> Column:
        return F.transform(grams, lambda g: F.xxhash64(g)) if hashed else F.col(grams) if isinstance(grams, str) else grams

    if isinstance(n, int):
        return with_grams(docs, n, text_col, token_filter).withColumn("grams", coded("grams"))
    docs = docs.withColumn("_tokens", keep_tokens(tokens(text_col), token_filter))
    per_size = F.array(
        *[F.struct(F.lit(k).alias("n"), coded(gram_array("_tokens", k)).alias("grams")) for k in n]
    )
    return docs.select("*", F.inline(per_size)).drop(text_col, "_tokens")


def class_term_counts(
    train_docs: DataFrame,
    n: int | Sequence[int],
    token_filter: TokenPredicate | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    keys: Sequence[str] = (),
) -> DataFrame:
    """tf(c, g): gram occurrences per (keys..., label, gram) over training documents.

    Documents are re-keyed to their label before the explode, so the map-side
    partial aggregate already folds each document's repeats. A document with
    grams but no label fails the job. With a list of sizes the result also
    has an ``n`` key.
    """
    occ = class_occurrences(train_docs, n, token_filter, id_col, text_col, keys)
    return occ.groupBy(*[c for c in occ.columns if c != "tf"]).agg(F.sum("tf").alias("tf"))


def class_occurrences(
    train_docs: DataFrame,
    n: int | Sequence[int],
    token_filter: TokenPredicate | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    keys: Sequence[str] = (),
    hashed: bool = False,
) -> DataFrame:
    """``class_term_counts`` before they are added up: a label and gram can have many rows, each with its tf."""
    docs = spread(train_docs.select(*keys, id_col, LABEL, text_col))
    if countable(n, token_filter):
        # Only a document without a label is named, so all others of a label are counted together.
        own = docs.withColumn(id_col, F.when(F.col(LABEL).isNull(), F.col(id_col)))
        gram = F.xxhash64(GRAM) if hashed else F.col(GRAM)
        occ = count_hex_grams(own, n, text_col, together=True).select(*keys, id_col, LABEL, gram.alias(GRAM), "tf")
    else:
        docs = keyed_grams(docs, n, text_col, token_filter, hashed)
        keys = (("n",) if not isinstance(n, int) else ()) + tuple(keys)
        occ = docs.select(*keys, id_col, LABEL, F.explode_outer("grams").alias(GRAM), F.lit(1).cast("long").alias("tf"))
    occ = fail_when(
        occ,
        F.col(LABEL).isNull() & F.col(GRAM).isNotNull(),
        F.concat(F.lit("training document without a label: "), F.col(id_col).cast("string")),
    ).where(F.col(GRAM).isNotNull())
    return occ.select(*keys, LABEL, GRAM, "tf")


def counts_with_df(tf: DataFrame, labels: Sequence, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame | None]:
    """(keys..., label, gram, tf, df), stored: counts added up, and how many labels have the gram.

    ``labels`` are those expected in ``tf``. If they are few, a gram's counts lie side by side in one
    row, so that it is shuffled once and nothing is sorted. This table comes second: (keys...,
    gram, df, _tf_0, _tf_1, ...), in the order of ``labels``.
    """
    if len(labels) <= MAX_LABELS_ABREAST:
        kind = tf.schema[LABEL].dataType
        values = [F.lit(x).cast(kind) for x in labels]
        known = F.coalesce(F.col(LABEL).isin(values), F.lit(False)) if values else F.lit(False)
        sums = [F.sum(F.when(F.col(LABEL) == v, F.col("tf")).otherwise(0)).alias(f"_tf_{i}") for i, v in enumerate(values)]
        others = F.count_if(~known).alias("_others")
        wide = materialize(tf.groupBy(*keys, GRAM).agg(*sums, others))
        if wide.where("_others > 0").isEmpty():
            each = [F.struct(v.alias(LABEL), F.col(f"_tf_{i}").alias("tf")) for i, v in enumerate(values)]
            df = sum(((F.col(f"_tf_{i}") != 0).cast("long") for i in range(len(values))), F.lit(0).cast("long"))
            each = F.array(*each) if each else F.array().cast(f"array<struct<label: {kind.simpleString()}, tf: bigint>>")
            wide = wide.withColumn("df", df).drop("_others")
            rows = wide.select(*keys, GRAM, "df", F.inline(each)).where("tf != 0")
            return rows.select(*keys, LABEL, GRAM, "tf", "df"), wide
    added = tf.groupBy(*keys, LABEL, GRAM).agg(F.sum("tf").alias("tf"))
    df = F.count(F.lit(1)).over(Window.partitionBy(*keys, GRAM))
    return materialize(added.withColumn("df", df).select(*keys, LABEL, GRAM, "tf", "df")), None


def class_weights(tf: DataFrame, keys: Sequence[str] = (), small: bool = False) -> DataFrame:
    """Add n_occ (N, the total occurrences), df (classes holding the gram) and w = tf * ln(N / df).

    df is a count over a window per gram: after the tf aggregate a gram has at
    most one row per class, so even the most common gram is a small window.
    """
    with_n = _with_total(tf, keys, "tf", "n_occ", small)
    per_gram = Window.partitionBy(*keys, GRAM)
    return (
        with_n.withColumn("df", F.count(F.lit(1)).over(per_gram))
        .withColumn("weight", F.col("tf") * F.log(F.col("n_occ") / F.col("df")))
        .select(*keys, LABEL, GRAM, "tf", "df", "weight", "n_occ")
    )


def class_totals(weights: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per class: number of distinct grams, total tf and total weight T(c)."""
    return weights.groupBy(*keys, LABEL).agg(
        F.count(F.lit(1)).alias("n_grams"),
        F.sum("tf").alias("total_tf"),
        F.sum("weight").alias("total_weight"),
    )


def class_priors(label_map: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each label's share of the label map: n_docs, prior and log_prior."""
    counts = label_map.where(F.col(LABEL).isNotNull()).groupBy(*keys, LABEL).agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    counts = _with_total(counts, keys, "n_docs", "_total")
    return counts.select(
        *keys,
        LABEL,
        "n_docs",
        (F.col("n_docs") / F.col("_total")).alias("prior"),
        F.log(F.col("n_docs") / F.col("_total")).alias("log_prior"),
    )


def _alpha_col(alpha: float | str) -> Column:
    return F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))


def _vsize_col(vsize: float | str | Column) -> Column:
    if isinstance(vsize, Column):
        return vsize
    return F.col(vsize) if isinstance(vsize, str) else F.lit(float(vsize))


def smoothed_likelihoods(
    weights: DataFrame,
    totals: DataFrame,
    alpha: float | str = 1.0,
    vsize: float | str | Column = 256.0,
    keys: Sequence[str] = (),
    log: bool = True,
    small: bool = False,
) -> DataFrame:
    """Additive smoothing of the class weights.

    With ``log``: loglik and unseen_loglik. Without: plain p and unseen_p,
    where alpha may be 0 and a zero denominator gives null.
    """
    a, v = _alpha_col(alpha), _vsize_col(vsize)
    joined = weights.join(_small(totals.select(*keys, LABEL, "total_weight"), small), [*keys, LABEL])
    denom = F.col("total_weight") + a * v
    if log:
        return joined.withColumn("loglik", F.log((F.col("weight") + a) / denom)).withColumn(
            "unseen_loglik", F.log(a / denom)
        )
    return joined.withColumn("p", F.try_divide(F.col("weight") + a, denom)).withColumn(
        "unseen_p", F.try_divide(a, denom)
    )


@dataclass
class NaiveBayesModel:
    """A trained model: a (label, gram) table and a class table, both DataFrames.

    ``grams``: keys..., label, gram, tf, df, weight, loglik.
    ``classes``: keys..., label, n_docs, prior, log_prior, n_grams, total_tf,
    total_weight, unseen_loglik.
    ``training_size``: keys..., n_occurrences (the N of the IDF).

    A model for several ``alphas`` has the key ``alpha`` in ``classes`` only. Its gram
    table holds no alpha and is stored once: (keys..., label, gram, tf, df, weight,
    total_weight). Alpha is applied when documents are scored.
    """

    grams: DataFrame
    classes: DataFrame
    training_size: DataFrame
    n: int | Sequence[int]
    alpha: float | str
    vsize: float | str | Column
    token_filter: TokenPredicate | None = None
    keys: tuple[str, ...] = field(default_factory=tuple)
    small_classes: bool = True
    alphas: tuple[float, ...] = ()
    hashed: bool = False
    # If there are few labels: one row per gram with its gain for each of them, (keys..., gram, _total, _gain_0, _seen_0, ...).
    labels: tuple = ()
    abreast: DataFrame | None = None

    @property
    def gram_keys(self) -> tuple[str, ...]:
        """Keys of the gram table."""
        return tuple(k for k in self.keys if not (self.alphas and k == "alpha"))

    def candidates(self, prior: str = "raw") -> DataFrame:
        """Classes that can be predicted (at least one gram), with the prior to add."""
        if prior not in ("raw", "log"):
            raise ValueError(f"prior must be 'raw' or 'log', got {prior!r}")
        prior_col = F.col("prior" if prior == "raw" else "log_prior")
        cands = self.classes.where(F.col("n_grams") > 0).select(
            *self.keys, LABEL, prior_col.alias("prior_value"), "unseen_loglik"
        )
        return _small(cands, self.small_classes)

    def gains(self) -> DataFrame:
        """The gram table with gain = ln(1 + w / alpha) = loglik - unseen, which is never negative."""
        if self.alphas:
            return self.grams
        gain = F.log1p(F.col("weight") / _alpha_col(self.alpha))
        return self.grams.select(*self.keys, LABEL, GRAM, "loglik", gain.alias("gain"))

    def likelihoods(self) -> DataFrame:
        """(keys..., label, gram, loglik) of every gram that a class has seen."""
        if not self.alphas:
            return self.grams.select(*self.keys, LABEL, GRAM, "loglik")
        alpha = F.explode(F.array(*map(F.lit, self.alphas))).alias("alpha")
        loglik = F.log((F.col("weight") + F.col("alpha")) / (F.col("total_weight") + F.col("alpha") * _vsize_col(self.vsize)))
        return self.grams.select("*", alpha).select(*self.keys, LABEL, GRAM, loglik.alias("loglik"))


def fit(
    train_docs: DataFrame,
    label_map: DataFrame | None = None,
    *,
    n: int | Sequence[int] = 1,
    alpha: float | Sequence[float] = 1.0,
    vsize: float | None = None,
    token_filter: TokenPredicate | None = None,
    id_col: str = "doc_id",
    label_col: str = "label",
    text_col: str = "text",
    keys: Sequence[str] = (),
    hashed: bool = False,
) -> NaiveBayesModel:
    """Train the classifier.

    ``train_docs`` holds (keys..., id, label, text). ``label_map`` holds
    (keys..., id, label) and decides the priors; it defaults to the training
    documents, and labels without a document still count in it. ``n`` may be
    a list of sizes and ``alpha`` a list of values: one model is trained per
    value, under an ``n`` or ``alpha`` key, from a single pass over the text.
    ``hashed`` keeps 64-bit hashes in place of the grams, for models that are only
    used to predict: long grams then take a fraction of the space.
    """
    check_params(n, alpha)
    keys = tuple(keys)
    docs = train_docs.select(*keys, id_col, F.col(label_col).alias(LABEL), text_col)
    lm = (label_map if label_map is not None else train_docs).select(
        *keys, F.col(label_col).alias(LABEL)
    )
    tf = class_occurrences(docs, n, token_filter, id_col, text_col, keys, hashed)
    if not isinstance(n, int):
        sizes = F.explode(F.array(*[F.lit(k) for k in n])).alias("n")
        lm = lm.select(sizes, "*")
        keys = ("n", *keys)
    return fit_counts(tf, lm, n=n, alpha=alpha, vsize=vsize, token_filter=token_filter, keys=keys, hashed=hashed)


def fit_counts(
    tf: DataFrame,
    label_map: DataFrame,
    *,
    n: int | Sequence[int] = 1,
    alpha: float | Sequence[float] = 1.0,
    vsize: float | None = None,
    token_filter: TokenPredicate | None = None,
    keys: Sequence[str] = (),
    hashed: bool = False,
) -> NaiveBayesModel:
    """Train from class term counts (keys..., label, gram, tf) and a label map (keys..., label).

    Counts of one label and gram may come in several rows, which are added up.
    With several sizes ``n`` the counts carry an ``n`` key and the assumed
    vocabulary size is ``256 ** n`` per model.
    """
    check_params(n, alpha)
    keys = tuple(keys)
    if vsize is not None:
        v: float | Column = float(vsize)
    elif isinstance(n, int):
        v = default_vsize(n)
    else:
        v = F.pow(F.lit(256.0), F.col("n"))
    n_alphas = len(alpha) if isinstance(alpha, (list, tuple)) else 1
    labels = [r[0] for r in label_map.where(F.col(LABEL).isNotNull()).select(LABEL).distinct().limit(MAX_LABELS_ABREAST + 1).collect()]
    one_model = not keys and len(labels) <= MAX_LABELS_ABREAST
    n_classes = (len(labels) if one_model else label_map.select(*keys, LABEL).distinct().count()) * n_alphas
    small = n_classes <= MAX_BROADCAST_CLASSES
    model_alpha: float | str = float(alpha) if not isinstance(alpha, (list, tuple)) else "alpha"
    priors = class_priors(label_map, keys)
    alphas = tuple(map(float, alpha)) if isinstance(alpha, (list, tuple)) else ()
    counts, wide = counts_with_df(tf, labels, keys)
    # N first: every weight depends on it. Both tables have a row per class or model.
    size = counts.groupBy(*keys).agg(F.coalesce(F.sum("tf"), F.lit(0)).cast("bigint").alias("n_occurrences"))
    size = materialize(size)
    weight = F.col("tf") * F.log(F.col("n_occurrences") / F.col("df"))

    def sized(table: DataFrame) -> DataFrame:
        return table.join(_small(size, small), list(keys)) if keys else table.crossJoin(F.broadcast(size))

    weights = sized(counts).withColumn("weight", weight).drop("n_occurrences")
    per_class = materialize(class_totals(weights, keys))
    if alphas:
        totals = per_class.select(*keys, LABEL, "total_weight")
        grams = weights.join(_small(totals, small), [*keys, LABEL])
        grams = grams.select(*keys, LABEL, GRAM, "tf", "df", "weight", "total_weight")
    else:
        grams = smoothed_likelihoods(weights, per_class, model_alpha, v, keys, small=small)
        grams = grams.select(*keys, LABEL, GRAM, "tf", "df", "weight", "loglik")
    abreast = None
    if wide is not None and not alphas:
        idf = F.log(F.col("n_occurrences") / F.col("df"))
        each = [(F.col(f"_tf_{i}"), i) for i in range(len(labels))]
        gains = [F.log1p(c * idf / model_alpha).alias(f"_gain_{i}") for c, i in each]
        total = sum((c for c, _ in each), F.lit(0)).alias("_total")
        abreast = sized(wide).select(*keys, GRAM, total, *gains, *[(c != 0).alias(f"_seen_{i}") for c, i in each])
    per_class = priors.join(per_class, [*keys, LABEL], "left")
    if alphas:
        grid = F.explode(F.array(*map(F.lit, alphas))).alias("alpha")
        per_class, keys = per_class.select(grid, "*"), ("alpha", *keys)
    a = _alpha_col(model_alpha)
    classes = (
        per_class.na.fill({"n_grams": 0, "total_tf": 0, "total_weight": 0.0})
        .withColumn("unseen_loglik", F.log(a / (F.col("total_weight") + a * _vsize_col(v))))
        .select(
            *keys,
            LABEL,
            "n_docs",
            "prior",
            "log_prior",
            "n_grams",
            "total_tf",
            "total_weight",
            "unseen_loglik",
        )
    )
    return NaiveBayesModel(grams, classes, size, n, model_alpha, v, token_filter, keys, small, alphas, hashed, tuple(labels), abreast)


def test_grams(
    model: NaiveBayesModel,
    test_docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Test documents with their gram arrays and gram count ``m`` (which may be 0)."""
    tkeys = [k for k in model.keys if k in test_docs.columns]
    docs = keyed_grams(
        spread(test_docs.select(*tkeys, id_col, text_col), id_col), model.n, text_col, model.token_filter, model.hashed
    )
    if not isinstance(model.n, int):
        tkeys = ["n", *tkeys]
    return docs.select(*tkeys, id_col, F.size("grams").cast("bigint").alias("m"), "grams")


def test_term_counts(
    docs_with_grams: DataFrame, id_col: str = "doc_id", keep: bool = True
) -> DataFrame:
    """Raw count x(d, g) of every distinct gram of every test document (no IDF).

    ``explode_outer`` plus a null filter keeps the optimizer from adding a
    size check that would tokenise every document a second time. With
    ``keep`` the counts are checkpointed, since scoring reads them in several
    branches.
    """
    tkeys = [c for c in docs_with_grams.columns if c not in (id_col, "m", "grams")]
    occ = docs_with_grams.select(*tkeys, id_col, "m", F.explode_outer("grams").alias(GRAM))
    occ = occ.where(F.col(GRAM).isNotNull())
    counts = occ.groupBy(*tkeys, id_col, "m", GRAM).agg(F.count(F.lit(1)).alias("x"))
    return materialize(counts) if keep else counts


def scoring_counts(model: NaiveBayesModel, test_docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``test_term_counts`` of documents that are only scored: rows with one id may repeat a gram."""
    if not countable(model.n, model.token_filter):
        return test_term_counts(test_grams(model, test_docs, id_col, text_col), id_col)
    tkeys = [k for k in model.keys if k in test_docs.columns]
    counts = count_hex_grams(spread(test_docs.select(*tkeys, id_col, text_col)), model.n, text_col, out="x")
    return materialize(counts.withColumn(GRAM, F.xxhash64(GRAM)) if model.hashed else counts)


def predictable_documents(counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(keys..., id, m) of the test documents with at least one gram, from their counts."""
    tkeys = [c for c in counts.columns if c not in (id_col, "m", GRAM, "x")]
    return counts.select(*tkeys, id_col, "m").distinct()


def _join_keys(model: NaiveBayesModel, df: DataFrame) -> list[str]:
    return [k for k in model.keys if k in df.columns]


def shared_scores(
    model: NaiveBayesModel, counts: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Per (document, class) sharing at least one gram: gain, seen occurrences and their loglik sum.

    Other classes may have rows too, with zeros.
    """
    on = [*(k for k in model.gram_keys if k in counts.columns), GRAM]
    if model.abreast is not None:
        return _shared_abreast(model, _join_by_frequency(counts, model.abreast, on), id_col)
    joined = counts.join(model.gains(), on)
    x, group = F.col("x"), [*model.gram_keys, id_col, "m", LABEL]
    if not model.alphas:
        sums = [F.sum(x * F.col("gain")).alias("gain"), F.sum("x").alias("n_seen"), F.sum(x * F.col("loglik")).alias("seen_loglik")]
        return joined.groupBy(*group).agg(*sums)
    # The grams are joined once; each alpha only adds a sum.
    gains = [F.sum(x * F.log1p(F.col("weight") / a)).alias(f"_gain_{i}") for i, a in enumerate(model.alphas)]
    summed = joined.groupBy(*group).agg(F.sum("x").alias("n_seen"), *gains)
    each = F.array(*[F.struct(F.lit(a).alias("alpha"), F.col(f"_gain_{i}").alias("gain")) for i, a in enumerate(model.alphas)])
    unseen = model.classes.select(*model.keys, LABEL, "unseen_loglik")
    scored = summed.select(*group, "n_seen", F.inline(each)).join(_small(unseen, model.small_classes), [*model.keys, LABEL])
    return scored.withColumn("seen_loglik", F.col("gain") + F.col("n_seen") * F.col("unseen_loglik")).drop("unseen_loglik")


def _join_by_frequency(counts: DataFrame, grams: DataFrame, on: Sequence[str]) -> DataFrame:
    """``counts`` joined with a table of one row per gram and its ``_total`` of occurrences.

    The most frequent grams make up most of the counts. Their rows, a bounded number, are
    broadcast, so that only the counts of the other grams are shuffled.
    """
    # Totals are told apart by their magnitude, in quarters of a power of two.
    magnitude = F.floor(4 * F.log2("_total"))
    n, least = 0, None
    for size, more in sorted(grams.groupBy(magnitude.alias("size")).count().collect(), reverse=True):
        n += more
        if n > MAX_BROADCAST_GRAMS:
            break
        least = size
    else:
        return counts.join(F.broadcast(grams), on)
    if least is None:
        return counts.join(grams, on)
    frequent, others = grams.where(magnitude >= least), grams.where(magnitude < least)
    rest = counts.join(F.broadcast(frequent.select(*on)), on, "left_anti")
    return counts.join(F.broadcast(frequent), on).unionByName(rest.join(others, on))


def _shared_abreast(model: NaiveBayesModel, joined: DataFrame, id_col: str) -> DataFrame:
    """``shared_scores`` with one row per shared gram, whatever the number of classes."""
    x, group = F.col("x"), [*model.keys, id_col, "m"]
    numbers = range(len(model.labels))
    gains = [F.sum(x * F.col(f"_gain_{i}")).alias(f"_gain_{i}") for i in numbers]
    seen = [F.sum(F.when(F.col(f"_seen_{i}"), x).otherwise(0)).alias(f"_seen_{i}") for i in numbers]
    kind = model.classes.schema[LABEL].dataType
    each = [
        F.struct(F.lit(v).cast(kind).alias(LABEL), F.col(f"_gain_{i}").alias("gain"), F.col(f"_seen_{i}").alias("n_seen"))
        for i, v in enumerate(model.labels)
    ]
    each = F.array(*each) if each else F.array().cast(f"array<struct<label: {kind.simpleString()}, gain: double, n_seen: bigint>>")
    scored = joined.groupBy(*group).agg(*gains, *seen).select(*group, F.inline(each))
    unseen = model.classes.select(*model.keys, LABEL, "unseen_loglik")
    scored = scored.join(_small(unseen, model.small_classes), [*model.keys, LABEL])
    return scored.withColumn("seen_loglik", F.col("gain") + F.col("n_seen") * F.col("unseen_loglik")).drop("unseen_loglik")


def _pairs(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Every left row with every right row agreeing on ``on``.

    Used only where one side is a small dimension (the model's classes, or
    distinct gram counts): adaptive execution broadcasts the side whose
    measured size is under the broadcast threshold, and falls back to a
    distributed product above it.
    """
    if on:
        return left.join(right, list(on))
    return left.crossJoin(right)


def _best(df: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Highest score per group, exact ties to the smallest label."""
    best = df.groupBy(*by).agg(F.min(F.struct((-F.col(score)).alias("neg"), F.col(LABEL))).alias("b"))
    return best.select(*by, F.col("b.label").alias("prediction"), (-F.col("b.neg")).alias(score))


def predict(
    model: NaiveBayesModel,
    test_docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prior: str = "raw",
    with_score: bool = False,
) -> DataFrame:
    """Highest-scoring class per test document with at least n tokens: (keys..., id, prediction)."""
    counts = scoring_counts(model, test_docs, id_col, text_col)
    return predict_counts(model, counts, id_col=id_col, prior=prior, with_score=with_score)


def predict_counts(
    model: NaiveBayesModel, counts: DataFrame, *, id_col: str = "doc_id", prior: str = "raw", with_score: bool = False
) -> DataFrame:
    """``predict`` for documents whose term counts (``test_term_counts``) are known already."""
    cands = model.candidates(prior)
    docs = predictable_documents(counts, id_col)
    tkeys = _join_keys(model, docs)
    base = F.col("prior_value") + F.col("m") * F.col("unseen_loglik")
    shared = shared_scores(model, counts, id_col).join(cands, [*model.keys, LABEL])
    full = shared.select(*model.keys, id_col, LABEL, (base + F.col("gain")).alias("score"))
    m_values = docs.select(*tkeys, "m").distinct()
    per_m = _pairs(m_values, cands, tkeys).select(
        *model.keys, "m", LABEL, base.alias("score")
    )
    best_m = _best(per_m, [*model.keys, "m"]).withColumnRenamed("prediction", LABEL)
    doc_base = docs.select(*tkeys, id_col, "m").join(best_m, [*tkeys, "m"]).select(
        *model.keys, id_col, LABEL, "score"
    )
    out = _best(full.unionByName(doc_base), [*model.keys, id_col])
    return out if with_score else out.drop("score")


def candidate_classes(
    model: NaiveBayesModel,
    test_docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every test document with at least one gram, paired with every predictable class."""
    counts = test_term_counts(test_grams(model, test_docs, id_col, text_col), id_col)
    docs = predictable_documents(counts, id_col)
    tkeys = _join_keys(model, docs)
    cands = model.candidates().select(*model.keys, LABEL)
    return _pairs(docs.select(*tkeys, id_col), cands, tkeys)


def lookup_likelihood(
    model: NaiveBayesModel,
    test_docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per (document, distinct gram, candidate): loglik if the class saw the gram, else its unseen value."""
    counts = test_term_counts(test_grams(model, test_docs, id_col, text_col), id_col)
    counts = counts.drop("m").withColumnRenamed("x", "tf")
    tkeys = _join_keys(model, counts)
    cands = model.candidates().select(*model.keys, LABEL, "unseen_loglik")
    known = counts.join(likelihood_maps(model, tkeys), [*tkeys, GRAM], "left")
    own = F.element_at("seen_by", F.struct(*_map_key(model, tkeys)))
    return _pairs(known, cands, tkeys).select(
        *model.keys,
        id_col,
        GRAM,
        LABEL,
        "tf",
        F.coalesce(own, "unseen_loglik").alias("loglik"),
        own.isNotNull().alias("seen"),
    )


def _map_key(model: NaiveBayesModel, by: Sequence[str]) -> list[str]:
    return [*(k for k in model.keys if k not in by), LABEL]


def likelihood_maps(model: NaiveBayesModel, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., gram): ``seen_by`` maps each class that saw the gram to its loglik.

    Map keys are structs of the model's other keys and the label. A gram has at most one entry
    per class, so joining documents on the gram alone brings all of its classes at once.
    """
    entry = F.struct(F.struct(*_map_key(model, by)), "loglik")
    return model.likelihoods().groupBy(*by, GRAM).agg(F.map_from_entries(F.collect_list(entry)).alias("seen_by"))


def class_scores(
    model: NaiveBayesModel,
    test_docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per (document, candidate): loglik_sum over every gram occurrence, before the prior."""
    counts = test_term_counts(test_grams(model, test_docs, id_col, text_col), id_col)
    docs = predictable_documents(counts, id_col)
    tkeys = _join_keys(model, docs)
    shared = shared_scores(model, counts, id_col).drop("m", "gain")
    cands = model.candidates().select(*model.keys, LABEL, "unseen_loglik")
    pairs = _pairs(docs.select(*tkeys, id_col, "m"), cands, tkeys)
    j = pairs.join(shared, [*model.keys, id_col, LABEL], "left")
    total = F.coalesce(F.col("seen_loglik"), F.lit(0.0)) + (
        F.col("m") - F.coalesce(F.col("n_seen"), F.lit(0))
    ) * F.col("unseen_loglik")
    return j.select(*model.keys, id_col, LABEL, total.alias("loglik_sum"))


def document_scores(model: NaiveBayesModel, counts: DataFrame, id_col: str = "doc_id", prior: str = "raw") -> DataFrame:
    """Score of every (document, candidate), prior included, from the documents' term counts.

    Adds up like ``predict``, so that both agree on the best class.
    """
    docs = predictable_documents(counts, id_col)
    tkeys = _join_keys(model, docs)
    gains = shared_scores(model, counts, id_col).select(*model.keys, id_col, LABEL, "gain")
    pairs = _pairs(docs, model.candidates(prior), tkeys).join(gains, [*model.keys, id_col, LABEL], "left")
    base = F.col("prior_value") + F.col("m") * F.col("unseen_loglik")
    return pairs.select(*model.keys, id_col, LABEL, (base + F.coalesce("gain", F.lit(0.0))).alias("score"))


def add_prior(
    model: NaiveBayesModel, scores: DataFrame, id_col: str = "doc_id", prior: str = "raw"
) -> DataFrame:
    """Add each class's prior once per (document, class): score = loglik_sum + prior."""
    cands = model.candidates(prior).select(*model.keys, LABEL, "prior_value")
    j = scores.join(cands, [*model.keys, LABEL])
    return j.select(
        *model.keys, id_col, LABEL, (F.col("loglik_sum") + F.col("prior_value")).alias("score")
    )


def best_class(scores: DataFrame, id_col: str = "doc_id", keys: Sequence[str] = ()) -> DataFrame:
    """Top-scoring label per document, exact ties to the smallest label; the score is dropped."""
    return _best(scores, [*keys, id_col]).drop("score")


def score_margin(scores: DataFrame, id_col: str = "doc_id", keys: Sequence[str] = ()) -> DataFrame:
    """Winner, runner-up and the margin between their scores, per document.

    A document has one row per candidate class, so each window holds only as
    many rows as there are classes.
    """
    w = Window.partitionBy(*keys, id_col).orderBy(F.col("score").desc(), F.col(LABEL).asc())
    ranked = scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    agg = ranked.groupBy(*keys, id_col).agg(
        F.max(F.when(F.col("_r") == 1, F.struct(F.col(LABEL), F.col("score")))).alias("a"),
        F.max(F.when(F.col("_r") == 2, F.struct(F.col(LABEL), F.col("score")))).alias("b"),
    )
    return agg.select(
        *keys,
        id_col,
        F.col("a.label").alias("prediction"),
        F.col("a.score").alias("score"),
        F.col("b.label").alias("runner_up"),
        F.col("b.score").alias("runner_up_score"),
        (F.col("a.score") - F.col("b.score")).alias("margin"),
    )
