"""Saved predictions brought up to date, and landings counted that came after a prediction."""

import datetime as dt
import json
import os
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gramweave.operators import classifier as nb
from gramweave.plans import refresh as rf
from gramweave.plans.family import BUCKET, Feed
from gramweave.streaming import landing_streams as ls

LANDED = "path string, generation long, landed_at timestamp, size_bytes long, content string"
LINES = "list_name string, kind string, line_no long, line string"
DUMPS = "run_id string, list_name string, written_at timestamp, body string"


def day(n, hour=0):
    return dt.datetime(2026, 10, n, hour, tzinfo=dt.UTC)


def file(name, generation, landed, text, kind="bytes"):
    return (f"{BUCKET}/{kind}/{name}.{kind}", generation, landed, None, text)


@pytest.fixture
def feed(spark):
    """Made-up feed: samples that never changed, came late, came again, vanished or are too short."""
    files = [
        file("same", 1, day(1), "x x"), file("newer", 1, day(1), "x"), file("newer", 2, day(9), "y y"),
        file("newer", 2, day(9), "y y"), file("lacking", 1, day(1), "y"), file("late", 1, day(9), "x"), file("blank", 1, day(9), " "),
        file("early version", 5, day(1), "x"), file("early version", 4, day(9), "y"), file("Same", 1, day(9), "y"),
    ]
    names = ["same", " newer\r", "lacking", "late", "late", "blank", "early version", "gone", ""]
    lists = [("t1", "test", i, n) for i, n in enumerate(names, 1)] + [("t2", "test", 1, "late"), ("t3", "test", 1, ""), ("a", "train", 1, "same")]
    saved = {"same": "9", "newer": "1", "blank": "1", "early version": "9", "not listed": "7", "null": None}
    runs = [
        ("r1", "t1", day(2), '{"same": "old"}'), ("r2", "t1", day(5), json.dumps(saved)), ("r2", "t1", day(5), json.dumps(saved)),
        ("r3", "t1", day(8), "not an object"), ("r0", "t1", day(5), "{}"), ("a1", "a", day(8), "{}"),
    ]
    empty = spark.createDataFrame([], "list_name string, line_no long, line string")
    return Feed(spark.createDataFrame(files, LANDED), spark.createDataFrame(lists, LINES), empty, empty, spark.createDataFrame(runs, DUMPS))


def test_only_new_and_missing_samples_are_scored(spark, scratch, feed, monkeypatch):
    model = nb.fit(spark.createDataFrame([("a", "1", "x x x"), ("b", "2", "y y y")], "doc_id string, label string, text string"))
    scored, predict = [], nb.predict

    def watched(model, docs, **kwargs):
        scored.append({r.doc_id for r in docs.collect()})
        return predict(model, docs, **kwargs)

    monkeypatch.setattr(nb, "predict", watched)
    want = {
        ("t1", "same", "9", False), ("t1", "early version", "9", False), ("t1", "not listed", "7", False), ("t1", "null", None, False),
        ("t1", "newer", "2", True), ("t1", "lacking", "2", True), ("t1", "late", "1", True), ("t2", "late", "1", True),
    }
    assert {tuple(r) for r in rf.refresh(feed, model, f"{scratch}/first").collect()} == want
    assert scored == [{"newer", "lacking", "late", "blank"}]

    again = rf.as_saved_runs(spark, f"{scratch}/first", "new", day(10))
    assert {r.list_name: json.loads(r.body) for r in again.collect()} == {
        name: {d: p for own, d, p, _ in want if own == name} for name in ("t1", "t2", "t3")
    }
    feed.prediction_dumps = feed.prediction_dumps.unionByName(again)
    second = rf.refresh(feed, model, f"{scratch}/second").collect()
    assert {tuple(r)[:3] for r in second} == {row[:3] for row in want} and not any(r.rescored for r in second)
    assert scored[1] <= {"blank"}


def test_late_landings_in_any_order_and_after_a_restart(spark, scratch):
    rng = random.Random(7)
    runs = [("r1", "t", day(5), '{"a": "1", "b c": "2"}'), ("r2", "t", day(3, 12), '{"a": "1"}'), ("r3", "t", day(1), "broken")]
    files = [file(rng.choice(["a", "b c", "A", "x"]), g, day(rng.randint(1, 8), 12), rng.choice(["t", "t", None])) for g in range(60)]
    files += [file("a", 100, day(3, 12), "same time"), file("a", 101, day(3, 13), "late"), file("a", 102, day(7), "t", "asm")]
    rows = [*files, *rng.choices(files, k=60)]
    rng.shuffle(rows)
    first = {f"{BUCKET}/bytes/a.bytes": day(3, 12), f"{BUCKET}/bytes/b c.bytes": day(5)}
    late = {(p, g, at) for p, g, at, _, text in files if text is not None and p in first and at > first[p]}
    want = Counter(at.date() for _, _, at in late)
    assert len(want) > 3

    predicted = ls.prediction_times(spark.createDataFrame(runs, DUMPS), BUCKET)
    parts = spark.createDataFrame(rows, LANDED).repartition(6)
    parts.write.parquet(f"{scratch}/parts")
    files = sorted(f for f in os.listdir(f"{scratch}/parts") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/inbox")
    for arrived in (files[:2], files[2:], []):
        for name in arrived:
            shutil.copy(f"{scratch}/parts/{name}", f"{scratch}/inbox/{name}")
        stream = ls.landing_stream(spark, f"{scratch}/inbox", files_per_batch=2)
        ls.run_late_landings(stream, predicted, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    got = ls.late_landings(spark, f"{scratch}/table")
    assert {r.day: r.late_landings for r in got.collect()} == want
    assert got.where(F.col("day").isNull()).count() == 0
