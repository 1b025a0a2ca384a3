"""File readers and writers."""

import json
import os

from pyspark.sql import functions as F
from gramweave.sources import sinks


def test_prediction_object_round_trip(spark, scratch):
    preds = spark.createDataFrame(
        [("a\"b", "1"), ("", "2"), ("c d", None), ("é", "3")], "doc_id string, prediction string"
    )
    path = os.path.join(scratch, "pred")
    sinks.write_prediction_object(preds, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        obj = json.load(fh)
    assert obj == {"a\"b": "1", "": "2", "c d": None, "é": "3"}
    back = {(r.doc_id, r.prediction) for r in sinks.read_prediction_object(spark, path).collect()}
    assert back == {("a\"b", "1"), ("", "2"), ("c d", None), ("é", "3")}
    assert {(r.doc_id, r.prediction) for r in sinks.read_json_object(spark, path).collect()} == back


def test_write_lines_keeps_order(spark, scratch):
    df = spark.range(5000).select(
        (F.lit(4999) - F.col("id")).alias("k"), F.concat(F.lit("n"), (F.lit(4999) - F.col("id")).cast("string")).alias("line")
    ).repartition(7)
    path = os.path.join(scratch, "lines")
    sinks.write_lines(df, path, order=["k"])
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    with open(os.path.join(path, files[0])) as fh:
        assert fh.read().split("\n")[:-1] == [f"n{i}" for i in range(5000)]


def test_prediction_objects_per_list(spark, scratch):
    rows = [("l1", f"d{i:04d}", str(i % 3)) for i in range(3000)] + [("l2", "x", "9"), ("l3 b", 'q"', None)]
    preds = spark.createDataFrame(rows, "list_name string, doc_id string, prediction string").repartition(7)
    path = os.path.join(scratch, "per-list")
    sinks.write_prediction_objects(preds, path, by="list_name")
    got = {}
    for folder in os.listdir(path):
        if not folder.startswith("list_name="):
            continue
        files = [f for f in os.listdir(os.path.join(path, folder)) if f.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(path, folder, files[0])) as fh:
            got[folder] = json.load(fh)
    assert set(got) == {"list_name=l1", "list_name=l2", "list_name=l3 b"}
    assert got["list_name=l1"] == {f"d{i:04d}": str(i % 3) for i in range(3000)}
    assert got["list_name=l2"] == {"x": "9"}
    assert got["list_name=l3 b"] == {'q"': None}


def test_empty_prediction_object(spark, scratch):
    path = os.path.join(scratch, "empty")
    sinks.write_prediction_object(spark.createDataFrame([], "doc_id string, prediction string"), path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, files[0])) as fh:
        assert json.load(fh) == {}
