"""The pyspark.ml wrapper gives the same predictions as the operators."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from gramweave.functions.text import hex_byte
from gramweave.operators import classifier as nb
from gramweave.operators.estimator import GramNaiveBayes
from tests.test_golden import TEST, TRAIN


def test_estimator_matches_operators(spark):
    train = spark.createDataFrame(TRAIN, "doc_id string, label string, text string")
    test = spark.createDataFrame(TEST, "doc_id string, label string, text string")
    for params in ({"n": 1}, {"n": 2, "alpha": 0.5}, {"n": 1, "prior": "log", "tokenFilter": hex_byte}):
        est = GramNaiveBayes(**params)
        out = est.fit(train).transform(test)
        assert out.count() == len(TEST)
        got = {r.doc_id: r.prediction for r in out.collect()}
        direct = nb.fit(train, n=params["n"], alpha=params.get("alpha", 1.0), token_filter=params.get("tokenFilter"))
        want = {r.doc_id: r.prediction for r in nb.predict(direct, test, prior=params.get("prior", "raw")).collect()}
        assert {k: v for k, v in got.items() if v is not None} == want
        assert all(got[k] is None for k in got if k not in want)


def test_estimator_in_a_pipeline_with_other_column_names(spark):
    train = spark.createDataFrame(TRAIN, "name string, family string, body string")
    test = spark.createDataFrame(TEST, "name string, family string, body string").withColumn("extra", F.lit(1))
    est = GramNaiveBayes(idCol="name", textCol="body", labelCol="family", predictionCol="guess")
    model = Pipeline(stages=[est]).fit(train)
    out = model.transform(test)
    assert set(out.columns) == {"name", "family", "body", "extra", "guess"}
    assert {r.name: r.guess for r in out.collect()}["q"] == "2"
    assert model.stages[0].classes.count() == 2
