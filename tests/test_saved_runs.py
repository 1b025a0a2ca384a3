"""Ranked mistakes of saved prediction runs, on small tables built here."""

import json
import logging
import os

import duckdb

from gramweave.operators.incremental import add_training, training_counts
from gramweave.plans import family, family_sql
from tests.oracle import assert_same

# Made-up list names, sample names and labels; the landing tables are copied
# from the smallest scale since these jobs do not read them.
NAMES = ["a ", "b", "c\r", "d", "e", "a"]
LABELS = ["1", " 2", "2", "3", "", "4\r"]
RUNS = [
    ("r1", "t1", {"a": "4", "b": "1", "c": "1", "d": "1", "e": "2", "z": "2"}),
    ("r2", "t1", {"a": "4"}),
    ("r2", "t1", {"a": "4"}),
    ("r3", "t1", {**{f"p{i}": f"v{i}" for i in range(7)}, "b": "2"}),
]


def build_tables(data_root, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    small = os.path.join(data_root, "sf0.001")
    for t in ("dump_files", "label_pairs", "documents", "labels"):
        con.execute(f"COPY (SELECT * FROM '{small}/{t}.parquet') TO '{folder}/{t}.parquet' (FORMAT parquet)")
    names = [("t1", "test", i + 1, line) for i, line in enumerate(NAMES)]
    labels = [("t1", i + 1, line) for i, line in enumerate(LABELS)]
    runs = [(r, lst, "2026-01-01 00:00:00+00", json.dumps(body)) for r, lst, body in RUNS]
    con.execute("CREATE TABLE n (list_name VARCHAR, kind VARCHAR, line_no BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO n VALUES (?, ?, ?, ?)", names)
    con.execute("CREATE TABLE l (list_name VARCHAR, line_no BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO l VALUES (?, ?, ?)", labels)
    con.execute("CREATE TABLE p (run_id VARCHAR, list_name VARCHAR, written_at TIMESTAMPTZ, body VARCHAR)")
    con.executemany("INSERT INTO p VALUES (?, ?, ?, ?)", runs)
    for t, f in (("n", "name_lists"), ("l", "label_lists"), ("p", "prediction_dumps")):
        con.execute(f"COPY {t} TO '{folder}/{f}.parquet' (FORMAT parquet)")


def test_top_confusions(spark, data_root, scratch):
    build_tables(data_root, scratch)
    got = family.top_confusions(spark, scratch)
    rows = sorted((r.run_id, r["rank"], r.expected, r.predicted, r.n) for r in got.collect())
    assert rows[:4] == [
        ("r1", 1, "2", "1", 2),
        ("r1", 2, None, "2", 1),
        ("r1", 3, "", "2", 1),
        ("r1", 4, "3", "1", 1),
    ]
    assert [r[3] for r in rows if r[0] == "r3"] == ["v0", "v1", "v2", "v3", "v4"]
    assert not [r for r in rows if r[0] == "r2"]
    assert_same(got, scratch, family_sql.TOP_CONFUSIONS_SQL, ["run_id", "rank"], 1e-12)


def test_confusion_counts_sum_to_keys(spark, data_root, scratch):
    build_tables(data_root, scratch)
    cells = {(r.run_id, r.expected, r.predicted): r.n for r in family.confusion_matrix(spark, scratch).collect()}
    assert sum(n for (run, _, _), n in cells.items() if run == "r1") == 6
    assert cells[("r2", "4", "4")] == 1
    assert cells[("r1", "2", "1")] == 2


def test_class_precision_recall(spark, data_root, scratch):
    build_tables(data_root, scratch)
    cells = [(r.run_id, r.expected, r.predicted, r.n) for r in family.confusion_matrix(spark, scratch).collect()]
    got = {(r.run_id, r.label): r for r in family.class_precision_recall(spark, scratch).collect()}
    want = {}
    for run, e, p, n in cells:
        for c in {e, p} - {None}:
            tp, fp, fn = want.get((run, c), (0, 0, 0))
            hit = e == p == c
            want[(run, c)] = (tp + n * hit, fp + n * (p == c and e != c), fn + n * (e == c and p != c))
    assert got.keys() == want.keys()
    for k, (tp, fp, fn) in want.items():
        r = got[k]
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        assert r.precision == (tp / (tp + fp) if tp + fp else None)
        assert r.recall == (tp / (tp + fn) if tp + fn else None)
        assert r.f1 == (2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else None)


def test_a_relabelled_document_counts_once(spark):
    def labels(*pairs):
        return spark.createDataFrame(pairs, "doc_id string, label string")

    docs = spark.createDataFrame([("x", "a a b"), ("y", "a")], "doc_id string, text string")
    state = training_counts(docs.join(labels(("x", "1"), ("y", "1")), "doc_id"), labels(("x", "1"), ("y", "1")))
    for label in (None, "1", "2"):
        state = add_training(state, docs, labels(("x", label), ("y", "1")))
    got = {(r.label, r.gram): r.tf for r in state.class_tf.collect()}
    assert got == {("2", "a"): 2, ("2", "b"): 1, ("1", "a"): 1}
