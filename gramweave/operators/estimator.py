"""The classifier as a ``pyspark.ml`` Estimator and Model, for use in ML pipelines.

``GramNaiveBayes().fit(train)`` trains on a (id, label, text) DataFrame and
returns a ``GramNaiveBayesModel`` whose ``transform`` adds a prediction
column. Both delegate to ``classifier.fit`` and ``classifier.predict``, so
the model is the same pair of DataFrames and nothing passes through the
driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate
from gramweave.operators import classifier as nb


class _GramParams(HasLabelCol, HasPredictionCol):
    n = Param(Params._dummy(), "n", "gram size, at least 1", TypeConverters.toInt)
    alpha = Param(Params._dummy(), "alpha", "additive smoothing, > 0", TypeConverters.toFloat)
    vsize = Param(
        Params._dummy(), "vsize", "assumed vocabulary size; unset means 256^n", TypeConverters.toFloat
    )
    idCol = Param(Params._dummy(), "idCol", "document id column", TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "document text column", TypeConverters.toString)
    prior = Param(
        Params._dummy(), "prior", "'raw' adds the class share, 'log' its logarithm", TypeConverters.toString
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            n=1, alpha=1.0, idCol="doc_id", textCol="text", labelCol="label",
            predictionCol="prediction", prior="raw",
        )

    def _vsize(self) -> float | None:
        return self.getOrDefault(self.vsize) if self.isDefined(self.vsize) else None


class GramNaiveBayes(Estimator, _GramParams):
    """Smoothed multinomial Naive Bayes over TF-IDF-weighted token n-grams.

    ``tokenFilter`` is a ``Column -> Column`` token predicate applied before
    windowing (for example ``functions.hex_byte``); it is kept on the
    estimator and its models rather than as a Param, since it is code.
    """

    @keyword_only
    def __init__(
        self,
        *,
        n: int = 1,
        alpha: float = 1.0,
        vsize: float | None = None,
        idCol: str = "doc_id",
        textCol: str = "text",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        prior: str = "raw",
        tokenFilter: TokenPredicate | None = None,
    ) -> None:
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if k != "tokenFilter" and v is not None}
        self._set(**kwargs)
        self.tokenFilter = tokenFilter

    def _fit(self, dataset: DataFrame) -> GramNaiveBayesModel:
        g = self.getOrDefault
        model = nb.fit(
            dataset,
            n=g(self.n),
            alpha=g(self.alpha),
            vsize=self._vsize(),
            token_filter=self.tokenFilter,
            id_col=g(self.idCol),
            label_col=g(self.labelCol),
            text_col=g(self.textCol),
        )
        out = GramNaiveBayesModel(model)
        self._copyValues(out)
        return out


class GramNaiveBayesModel(Model, _GramParams):
    """A trained model; ``tables`` is the underlying ``classifier.NaiveBayesModel``."""

    def __init__(self, tables: nb.NaiveBayesModel | None = None) -> None:
        super().__init__()
        self.tables = tables

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Every input row with the predicted label; null for documents with fewer than n tokens.

        The input's id column must be unique. Predictions are computed from the
        id and text columns alone and joined back on the id.
        """
        g = self.getOrDefault
        id_col, pred_col = g(self.idCol), g(self.predictionCol)
        pred = nb.predict(
            self.tables, dataset.select(id_col, g(self.textCol)), id_col=id_col,
            text_col=g(self.textCol), prior=g(self.prior),
        )
        return dataset.join(pred.select(id_col, F.col("prediction").alias(pred_col)), id_col, "left")

    @property
    def classes(self) -> DataFrame:
        """Per class: n_docs, prior, log_prior, n_grams, total_tf, total_weight, unseen_loglik."""
        return self.tables.classes

    @property
    def grams(self) -> DataFrame:
        """Per (label, gram): tf, df, weight and loglik."""
        return self.tables.grams
