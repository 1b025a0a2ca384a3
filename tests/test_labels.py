"""Name lists, label lists, label CSV files and prediction objects."""

import pytest
from pyspark.sql import functions as F

from gramweave.operators import evaluation as ev
from gramweave.operators import labels as lb


def lines(spark, rows, name_col="list_name"):
    return spark.createDataFrame(rows, f"{name_col} string, line_no long, line string")


def test_pair_labels_pads_and_drops(spark):
    names = lines(spark, [("L", 1, "a\r"), ("L", 2, " b"), ("L", 3, "c"), ("L", 4, "  ")])
    labels = lines(spark, [("L", 1, "1"), ("L", 2, "2 ")])
    named = lb.list_names(names.withColumn("kind", F.lit("train")))
    got = {r.name: r.label for r in lb.pair_labels(named, labels).collect()}
    assert got == {"a": "1", "b": "2", "c": None}


def test_pair_labels_last_line_wins(spark):
    names = lines(spark, [("L", 1, "a"), ("L", 2, "a")])
    labels = lines(spark, [("L", 1, "1"), ("L", 2, "2"), ("L", 3, "3")])
    named = lb.list_names(names.withColumn("kind", F.lit("train")))
    assert [(r.name, r.line_no, r.label) for r in lb.pair_labels(named, labels).collect()] == [("a", 2, "2")]


def test_zip_lines_rejects_unequal_lists(spark):
    names = lines(spark, [("A", 1, "A"), ("A", 2, "B"), ("A", 3, "C"), ("B", 1, "x"), ("B", 2, "y"), ("B", 3, "z")])
    labels = lines(spark, [("A", 1, "1"), ("A", 2, "2"), ("A", 3, "3"), ("B", 1, "1"), ("B", 2, "2")])
    pairs, rejected = lb.zip_lines(names, labels)
    got = sorted((r.line_no, r.a, r.b) for r in pairs.collect())
    assert got == [(1, "A", "1"), (2, "B", "2"), (3, "C", "3")]
    assert [(r.list_name, r.first_lines, r.second_lines) for r in rejected.collect()] == [("B", 3, 2)]


def test_accuracy_counts_null_matches_and_missing_keys(spark):
    pred = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "1")], "doc_id string, prediction string")
    exp = spark.createDataFrame([("a", "1"), ("b", "1"), ("z", "1")], "doc_id string, label string")
    r = ev.accuracy(pred, exp).first()
    assert (r.matches, r.total) == (1, 3)
    assert r.accuracy == pytest.approx(1 / 3)


def test_label_conflicts_compare_exact_strings(spark):
    pairs = spark.createDataFrame(
        [("a", "3"), ("a", "03"), ("a", "3"), ("b", "1"), ("b", None)], "name string, label string"
    )
    got = [(r.name, r.n_labels, r.labels) for r in lb.label_conflicts(pairs).collect()]
    assert got == [("a", 2, "03,3")]


def test_precision_recall_from_confusion(spark):
    conf = spark.createDataFrame(
        [("1", "1", 3), ("1", "2", 1), (None, "2", 1), ("2", None, 2)],
        "expected string, predicted string, n long",
    )
    got = {r.label: (r.tp, r.fp, r.fn) for r in ev.precision_recall(conf).collect()}
    assert got == {"1": (3, 0, 1), "2": (0, 2, 2)}
