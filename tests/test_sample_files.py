"""Training, predicting and merging from plain files."""

import json
import os

import pytest

from gramweave.plans import sample_files as sf


def write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def test_classify_files(spark, scratch):
    # Made-up samples: family 1 has much x, family 2 much y.
    samples = {"a b+1.bytes": "x x x", "c.bytes": "y y", "d.bytes": "x y y", "unlisted.bytes": "y " * 99, "empty.bytes": ""}
    train = write(f"{scratch}/train", samples)
    test = write(f"{scratch}/test", {"t1.bytes": "x x", "t2.bytes": "y y y"})
    names = write(f"{scratch}/names", {"l1": "a b+1\n c\nd\nempty\nnone\nbare\n", "t": "t1\nt2\ngone\n", "u": "\n"})
    labels = write(f"{scratch}/labels", {"l1": "1\n2\n2\n1\n2\n", "t": "1\n1\n2\n"})
    out = f"{scratch}/out"
    args = (spark, train, f"{names}/l1", f"{labels}/l1", [f"{names}/t", f"{names}/u"], test)
    rows = sf.classify_files(*args, f"{labels}/t", output_dir=out)
    assert sorted(map(tuple, rows.collect())) == [("t", "t1", "1", "1"), ("t", "t2", "2", "1")]
    scores = {r.list_name: (r.matches, r.total, r.accuracy) for r in spark.read.parquet(f"{out}/scores").collect()}
    assert scores == {"t": (1, 2, 0.5), "u": (0, 0, None)}
    left_out = {tuple(r) for r in spark.read.parquet(f"{out}/left_out").collect()}
    assert left_out == {("bare", "no_label"), ("gone", "no_test_text")} | {
        (name, "no_train_text") for name in ("bare", "none")
    }
    for folder, expected in (("list_name=t", {"t1": "1", "t2": "2"}), ("list_name=u", {})):
        (part,) = [p for p in os.listdir(f"{out}/predictions/{folder}") if p.startswith("part-")]
        with open(f"{out}/predictions/{folder}/{part}") as fh:
            assert json.load(fh) == expected
    unscored = sf.classify_files(*args).collect()
    assert sorted(map(tuple, unscored)) == [("t", "t1", "1", None), ("t", "t2", "2", None)]


def test_merge_files(spark, scratch):
    folder = write(scratch, {"names": " a\nb \n", "labels": "1\n2\n", "short": "1\n"})
    sf.merge_files(spark, f"{folder}/names", f"{folder}/labels", f"{folder}/merged")
    assert [r.value for r in spark.read.text(f"{folder}/merged").collect()] == ["a, 1", "b, 2"]
    with pytest.raises(ValueError, match="2 name lines but 1 label lines"):
        sf.merge_files(spark, f"{folder}/names", f"{folder}/short", f"{folder}/none")
    assert not os.path.exists(f"{folder}/none")


def test_merge_folders(spark, scratch):
    # Made-up lists: odd spaces, blank and repeated names, CRLF, a comma in a name, unequal lengths.
    names = {"01": " a\r\nb\n\na\n", "comma": "a,b\n", "long": "a\nb\n", "x=y": "\u2003é\n"}
    labels = {"01": "1\n 02\t\n3\n4\n", "comma": "1\n", "long": "1\n", "x=y": "1\n", "alone": "1\n"}
    folders = write(f"{scratch}/n", names), write(f"{scratch}/l", labels)
    rejected = sf.merge_folders(spark, *folders, f"{scratch}/merged")
    assert {tuple(r) for r in rejected.collect()} == {("long", 2, 1), ("alone", 0, 1)}
    assert [r.value for r in spark.read.text(f"{scratch}/merged/list_name=01").collect()] == ["a, 1", "b, 02", ", 3", "a, 4"]
    got = {tuple(r) for r in sf.read_label_folder(spark, f"{scratch}/merged").collect()}
    assert got == {("01", "a", 4, "4"), ("01", "b", 2, "02"), ("01", "", 3, "3"), ("x=y", "é", 1, "1")}
