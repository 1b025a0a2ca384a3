"""The four-document golden corpus, with every intermediate value checked."""

import math

import pytest
from pyspark.sql import functions as F

from gramweave.operators import classifier as nb
from gramweave.operators import evaluation as ev

TRAIN = [("a", "1", "00 00 FF"), ("b", "1", "00 8B"), ("c", "1", "00"), ("d", "2", "FF E8 E8")]
TEST = [
    ("p", "1", "00 8B"),
    ("q", "2", "E8 E8 FF"),
    ("r", "1", "ZZ"),
    ("s", "2", "E8"),
    ("t", "1", ""),
    ("u", "1", "E8 8B"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    train = spark.createDataFrame(TRAIN, "doc_id string, label string, text string")
    test = spark.createDataFrame(TEST, "doc_id string, label string, text string")
    return train, test


def rows(df, *cols):
    keys = cols[:-1]
    if len(keys) == 1:
        return {r[keys[0]]: r[cols[-1]] for r in df.collect()}
    return {tuple(r[c] for c in keys): r[cols[-1]] for r in df.collect()}


def test_unigram_model(corpus):
    train, _ = corpus
    m = nb.fit(train, n=1)
    g = {(r.label, r.gram): r for r in m.grams.collect()}
    assert set(g) == {("1", "00"), ("1", "8B"), ("1", "FF"), ("2", "E8"), ("2", "FF")}
    assert g[("1", "00")].tf == 4 and g[("1", "00")].df == 1
    assert g[("1", "FF")].df == 2
    assert g[("1", "00")].weight == pytest.approx(8.788898, abs=1e-6)
    assert g[("1", "FF")].weight == pytest.approx(1.504077, abs=1e-6)
    assert g[("1", "00")].loglik == pytest.approx(-3.311565, abs=1e-6)
    assert g[("1", "8B")].loglik == pytest.approx(-4.430531, abs=1e-6)
    assert g[("2", "E8")].loglik == pytest.approx(-3.882587, abs=1e-6)
    assert g[("2", "FF")].loglik == pytest.approx(-4.650037, abs=1e-6)
    c = {r.label: r for r in m.classes.collect()}
    assert c["1"].prior == 0.75 and c["2"].prior == 0.25
    assert c["1"].total_weight == pytest.approx(12.490200, abs=1e-6)
    assert c["2"].unseen_loglik == pytest.approx(-5.567957, abs=1e-6)
    assert m.training_size.collect()[0].n_occurrences == 9


def test_unigram_scores_and_predictions(corpus):
    train, test = corpus
    m = nb.fit(train, n=1)
    scores = rows(nb.add_prior(m, nb.class_scores(m, test)), "doc_id", "label", "score")
    expected = {
        ("p", "1"): -6.9921, ("p", "2"): -10.8859,
        ("q", "1"): -15.1105, ("q", "2"): -12.1652,
        ("r", "1"): -4.8428, ("r", "2"): -5.3180,
        ("s", "1"): -4.8428, ("s", "2"): -3.6326,
        ("u", "1"): -9.2733, ("u", "2"): -9.2005,
    }
    assert set(scores) == set(expected)
    for k, v in expected.items():
        assert scores[k] == pytest.approx(v, abs=1e-4)
    pred = rows(nb.predict(m, test), "doc_id", "prediction")
    assert pred == {"p": "1", "q": "2", "r": "1", "s": "2", "u": "2"}
    assert rows(nb.best_class(nb.add_prior(m, nb.class_scores(m, test))), "doc_id", "prediction") == pred
    logp = rows(nb.predict(m, test, prior="log"), "doc_id", "prediction")
    assert logp["u"] == "1"
    acc = ev.accuracy(nb.predict(m, test), test.select("doc_id", "label")).collect()[0]
    assert (acc.matches, acc.total, acc.accuracy) == (4, 5, 0.8)


def test_bigram_model(corpus):
    train, test = corpus
    m = nb.fit(train, n=2)
    g = {(r.label, r.gram): r.weight for r in m.grams.collect()}
    assert set(g) == {("1", "00 00"), ("1", "00 FF"), ("1", "00 8B"), ("2", "FF E8"), ("2", "E8 E8")}
    for w in g.values():
        assert w == pytest.approx(math.log(5), abs=1e-6)
    assert m.classes.where("label = '1'").collect()[0].prior == 0.75
    scores = rows(nb.add_prior(m, nb.class_scores(m, test)), "doc_id", "label", "score")
    assert scores[("p", "1")] == pytest.approx(-9.3813, abs=1e-4)
    assert scores[("q", "2")] == pytest.approx(-20.9717, abs=1e-4)
    assert scores[("u", "1")] == pytest.approx(-10.3404, abs=1e-4)
    pred = rows(nb.predict(m, test), "doc_id", "prediction")
    assert pred == {"p": "1", "q": "2", "u": "1"}
    acc = ev.accuracy(nb.predict(m, test), test.select("doc_id", "label")).collect()[0]
    assert (acc.matches, acc.total, acc.accuracy) == (3, 3, 1.0)


def test_tie_goes_to_smallest_label(spark):
    train = spark.createDataFrame(
        [("x", "2", "aa bb"), ("y", "1", "aa bb")], "doc_id string, label string, text string"
    )
    m = nb.fit(train)
    test = spark.createDataFrame([("z", "aa cc")], "doc_id string, text string")
    assert nb.predict(m, test).collect()[0].prediction == "1"


def test_plain_likelihoods_without_smoothing(spark):
    w = spark.createDataFrame([("c", "x", 3.0, 3), ("c", "y", 1.0, 1)], "label string, gram string, weight double, tf long")
    totals = nb.class_totals(w)
    p = nb.smoothed_likelihoods(w, totals, 0.0, 256.0, log=False)
    got = {r.gram: (r.p, r.unseen_p) for r in p.collect()}
    assert got == {"x": (0.75, 0.0), "y": (0.25, 0.0)}


def test_rejects_bad_parameters(corpus):
    train, _ = corpus
    with pytest.raises(ValueError):
        nb.fit(train, alpha=0.0)
    with pytest.raises(ValueError):
        nb.fit(train, n=0)


def test_missing_label_fails(spark):
    train = spark.createDataFrame(
        [("a", "1", "00"), ("b", None, "8B")], "doc_id string, label string, text string"
    )
    with pytest.raises(Exception, match="without a label"):
        nb.fit(train)


def test_empty_evaluation_has_null_accuracy(spark):
    empty = spark.createDataFrame([], "doc_id string, prediction string")
    exp = spark.createDataFrame([("a", "1")], "doc_id string, label string")
    r = ev.accuracy(empty, exp).collect()[0]
    assert (r.matches, r.total, r.accuracy) == (0, 0, None)


def test_count_matches_rules(spark):
    pred = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "1")], "doc_id string, prediction string")
    exp = spark.createDataFrame([("a", "1"), ("b", "1"), ("z", "1")], "doc_id string, label string")
    assert ev.count_matches(pred, exp).collect()[0].matches == 1
    assert F is not None
