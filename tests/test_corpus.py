"""The landing log: current versions, re-deliveries, upserts and streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gramweave.operators import corpus as cp
from gramweave.sources.store import BatchTable
from gramweave.streaming import landing_streams as ls

T0 = dt.datetime(2026, 10, 1)
HOT = "gs://b/bytes/hot.bytes"


def landings(spark):
    rows = [(HOT, g, T0 + dt.timedelta(hours=g), 5, "00 FF") for g in range(1, 40)]
    rows += [
        ("gs://b/bytes/t.bytes", 1, T0, 3, "00 "),
        ("gs://b/bytes/t.bytes", 2, T0, 5, "00 FF"),
        ("gs://b/bytes/t.bytes", 2, T0, 5, "00 FF"),
        ("gs://b/bytes/t.bytes", 3, T0, None, None),
        ("gs://b/asm/x y.asm", 7, T0, 0, ""),
        ("gs://b/bytes/gone.bytes", 4, T0, None, None),
    ]
    return spark.createDataFrame(rows, ls.LANDING_SCHEMA)


def test_current_corpus_picks_newest_body(spark):
    cur = {r.path: r for r in cp.current_corpus(landings(spark)).collect()}
    assert set(cur) == {HOT, "gs://b/bytes/t.bytes", "gs://b/asm/x y.asm"}
    assert cur[HOT].generation == 39
    assert cur["gs://b/bytes/t.bytes"].generation == 2
    assert cur["gs://b/asm/x y.asm"].file_type == "asm" and cur["gs://b/asm/x y.asm"].name == "x y"


def test_relanded_objects_flags_truncated_copies(spark):
    got = {r.path: r for r in cp.relanded_objects(landings(spark)).collect()}
    t = got["gs://b/bytes/t.bytes"]
    assert (t.n_rows, t.n_versions, t.n_contents, t.current_generation, t.had_truncated) == (4, 3, 2, 2, True)
    h = got[HOT]
    assert (h.n_rows, h.n_versions, h.n_contents, h.had_truncated) == (39, 39, 1, False)
    g = got["gs://b/bytes/gone.bytes"]
    assert (g.n_contents, g.current_generation, g.had_truncated) == (0, None, False)


def test_batches_in_any_order_give_the_current_corpus(spark, scratch):
    log = landings(spark)
    whole = sorted(cp.current_corpus(log).collect())
    table = ls.corpus_table(spark, os.path.join(scratch, "corpus"))
    for k in (2, 0, 1, 2):
        table.write(cp.current_corpus(log.where(F.pmod(F.col("generation"), F.lit(3)) == k)), f"b{k}")
    assert sorted(ls.stored_corpus(spark, table.path).collect()) == whole
    small = table.compact(os.path.join(scratch, "compacted"), cp.current_corpus)
    assert sorted(small.read().collect()) == whole


def count_tables(spark, scratch):
    docs = BatchTable(spark, os.path.join(scratch, "docs"), ls.DOC_COUNT_SCHEMA)
    return docs, BatchTable(spark, os.path.join(scratch, "classes"), ls.CLASS_COUNT_SCHEMA)


def test_counts_survive_a_stop_a_replay_and_a_new_stream(spark, scratch):
    labels = spark.createDataFrame([("a", "1"), ("b", "2")], "doc_id string, label string")

    def batch(*rows):
        return spark.createDataFrame([(p, g, T0, 1, text) for p, g, text in rows], ls.LANDING_SCHEMA)

    first = batch(("gs://b/bytes/a.bytes", 1, "x x y"), ("gs://b/bytes/b.bytes", 1, "x"), ("gs://b/bytes/sub/a.bytes", 9, "q"))
    second = batch(("gs://b/bytes/a.bytes", 2, "y z"), ("gs://b/bytes/b.txt", 9, "q"), ("gs://b/bytes/b.bytes", 2, ""))
    docs, classes = count_tables(spark, scratch)
    ls.count_batch(docs, classes, first, "s-0", labels, "gs://b")

    class Stopped(BatchTable):
        def write(self, rows, batch):
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):  # after the samples' counts, before the classes'
        ls.count_batch(docs, Stopped(spark, classes.path, classes.schema), second, "s-1", labels, "gs://b")
    for name in ("s-1", "s-1"):
        ls.count_batch(docs, classes, second, name, labels, "gs://b")
    for name, again in (("t-0", first), ("t-1", second)):  # a new stream reads everything once more
        ls.count_batch(docs, classes, again, name, labels, "gs://b")
    assert sorted(map(tuple, ls.class_counts(spark, classes.path).collect())) == [("1", "y", 1), ("1", "z", 1)]


def test_stream_survives_restart(spark, scratch):
    log = landings(spark)
    inbox, ckpt = os.path.join(scratch, "inbox"), os.path.join(scratch, "ckpt")
    table_path = os.path.join(scratch, "live")
    batches = [log.where(F.pmod(F.col("generation"), F.lit(3)) == k) for k in range(3)]
    for i, b in enumerate(batches):
        b.coalesce(1).write.parquet(os.path.join(inbox, f"b{i}"))
        os.utime(os.path.join(inbox, f"b{i}"))
    for _ in range(2):
        stream = ls.landing_stream(spark, os.path.join(inbox, "*"))
        ls.run_current_corpus(stream, table_path, ckpt).awaitTermination()
    got = sorted(ls.stored_corpus(spark, table_path).collect())
    assert got == sorted(cp.current_corpus(log).collect())
