"""List and label-file jobs against plain Python, on scale 0.01 and the odd-rows copy."""

import math
import os
from collections import Counter

import pytest

from gramweave.plans import family, landing
from tests.brute import grams, table
from tests.test_brute_family import Feed, positional, strip


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_read_label_csv(spark, folder):
    by_file = {}
    for r in table(folder, "label_pairs"):
        by_file.setdefault(r["file_name"], []).append(r)
    want = set()
    for file_name, lines in by_file.items():
        fields = [r["line"].split(",") for r in lines]
        if any(len(f) != 2 for f in fields):
            continue
        last = {}
        for r, (k, v) in sorted(zip(lines, fields), key=lambda p: p[0]["line_no"]):
            last[strip(k)] = strip(v)
        want |= {(file_name, k, v) for k, v in last.items()}
    got = {(r.file_name, r.doc_id, r.label) for r in family.read_label_csv(spark, folder).collect()}
    assert got == want


def test_class_log_priors_are_logs_of_priors(spark, folder):
    priors = {r.label: r for r in family.class_priors(spark, folder).collect()}
    logs = {r.label: r for r in family.class_log_priors(spark, folder).collect()}
    assert logs.keys() == priors.keys()
    for label, r in logs.items():
        assert r.n_names == priors[label].n_names
        assert math.isclose(r.log_prior, math.log(priors[label].prior), rel_tol=1e-12, abs_tol=1e-15)
    assert math.isclose(sum(math.exp(r.log_prior) for r in logs.values()), 1.0, rel_tol=1e-12)


def test_vocabulary_size(spark, folder):
    train, _ = positional(Feed(folder), "bytes")
    got = {r.n: (r.distinct_grams, r.assumed_v) for r in family.vocabulary_size(spark, folder).collect()}
    want = {n: (len({g for _, text in train for g in grams(text, n)}), 256**n) for n in (1, 2, 3)}
    assert got == want


def test_merge_label_files(spark, folder):
    names = sorted(table(folder, "name_lists"), key=lambda r: (r["list_name"], r["line_no"]))
    lengths = [Counter(r["list_name"] for r in rows) for rows in (names, table(folder, "label_lists"))]
    aligned = [x for x in sorted(lengths[0]) if lengths[0][x] == lengths[1][x]]
    first = aligned[0] if aligned else names[0]["list_name"]
    a = [strip(r["line"]) for r in names if r["list_name"] == first]
    b = [strip(r["line"]) for r in sorted(table(folder, "label_lists"), key=lambda r: r["line_no"]) if r["list_name"] == first]
    if len(a) != len(b):
        with pytest.raises(ValueError):
            family.merge_label_files(spark, folder)
        return
    got = [(r.line_no, r.line) for r in family.merge_label_files(spark, folder).orderBy("line_no").collect()]
    assert got == [(i + 1, f"{x}, {y}") for i, (x, y) in enumerate(zip(a, b))]


def test_write_label_pairs(spark, folder):
    label_at = {(r["list_name"], r["line_no"]): strip(r["line"]) for r in table(folder, "label_lists")}
    last = {}
    for r in table(folder, "name_lists"):
        name = strip(r["line"])
        if r["kind"] == "train" and name:
            last[name] = max(last.get(name, (r["list_name"], r["line_no"])), (r["list_name"], r["line_no"]))
    entries = sorted((at, name, label_at.get(at)) for name, at in last.items())
    want = [f"{name}, {label}" for _, name, label in entries if label is not None]
    got = [r.line for r in family.write_label_pairs(spark, folder).orderBy("line_no").collect()]
    assert got == want


def test_read_manifest(spark, folder):
    lists = {}
    for r in table(folder, "name_lists"):
        lists.setdefault(r["list_name"], []).append(r)
    want = set()
    for name, rows in lists.items():
        stripped = [(r["line_no"], strip(r["line"])) for r in rows]
        if any(not s for _, s in stripped):
            continue
        for line_no, s in stripped:
            path = s + ".bytes" if s.startswith("/") else f"{family.BUCKET.rstrip('/')}/bytes/{s}.bytes"
            want.add((name, line_no, s, path))
    got = {(r.list_name, r.line_no, r.name, r.path) for r in landing.read_manifest(spark, folder).collect()}
    assert got == want


def test_manifest_check(spark, folder):
    landed = {r["path"] for r in table(folder, "dump_files") if r["content"] is not None}
    want = set()
    seen = set()
    for r in sorted(table(folder, "name_lists"), key=lambda r: (r["list_name"], r["line_no"])):
        name = strip(r["line"])
        if not name:
            status = "blank"
        elif (r["list_name"], name) in seen:
            status = "duplicate"
        elif f"{family.BUCKET.rstrip('/')}/bytes/{name}.bytes" not in landed:
            status = "missing"
        else:
            status = "ok"
        seen.add((r["list_name"], name))
        want.add((r["list_name"], r["line_no"], name, name != r["line"], status))
    got = {(r.list_name, r.line_no, r.name, r.padded, r.status) for r in family.manifest_check(spark, folder).collect()}
    assert got == want


def test_merged_list_defaults_to_one_with_a_label_per_name(spark, tmp_path):
    """Made-up lists: the first has a name more than labels."""
    lines = {"name_lists": [("a", 1), ("a", 2), ("b", 1)], "label_lists": [("a", 1), ("b", 1)]}
    for name in ("dump_files", "name_lists", "label_lists", "label_pairs", "prediction_dumps"):
        rows = [(x, "train", i, f"{name[:2]}{x}{i} ") for x, i in lines.get(name, [])]
        spark.createDataFrame(rows, "list_name string, kind string, line_no long, line string").write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in family.merge_label_files(spark, f"{tmp_path}").collect()] == [(1, "nab1, lab1")]
    with pytest.raises(ValueError, match="list a: 2 name lines but 1 label lines"):
        family.merge_label_files(spark, f"{tmp_path}", "a")
