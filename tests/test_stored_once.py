"""Grams and vectors are shuffled and stored once, whatever the number of labels, documents or blocks."""

import pytest

from gramweave.operators import classifier as nb
from tests.test_golden import TEST, TRAIN


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_of_frequent_grams_are_not_shuffled(spark, monkeypatch):
    train = spark.createDataFrame(TRAIN, "doc_id string, label string, text string")
    test = spark.createDataFrame(TEST, "doc_id string, label string, text string")
    model = nb.fit(train)
    counts = nb.test_term_counts(nb.test_grams(model, test))

    def scores():
        found = nb.shared_scores(model, counts)
        return plan(found), sorted((r.doc_id, r.label, round(r.gain, 9), r.n_seen) for r in found.collect())

    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        all_frequent, expected = scores()
        assert "hashpartitioning(gram" not in all_frequent
        n_grams = model.abreast.count()
        for limit in (0, n_grams // 2, n_grams - 1):
            monkeypatch.setattr(nb, "MAX_BROADCAST_GRAMS", limit)
            assert scores()[1] == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
