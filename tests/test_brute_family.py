"""Feed-family predictions against a plain-Python rebuild of names, labels, documents and model."""

import os
import string
from collections import defaultdict

import pytest

from gramweave.plans import family
from tests.brute import Brute, close_call, table

HEX = set(string.hexdigits)


def hex_byte(token):
    return len(token) == 2 and set(token) <= HEX


def strip(s):
    return s.strip().strip("᠎").strip()


class Feed:
    """Names, positional labels, CSV labels and newest documents, built with plain Python."""

    def __init__(self, folder):
        self.folder = folder
        self.names = [
            (r["list_name"], r["kind"], r["line_no"], strip(r["line"]))
            for r in table(folder, "name_lists")
            if strip(r["line"])
        ]
        label_at = {(r["list_name"], r["line_no"]): strip(r["line"]) for r in table(folder, "label_lists")}
        last = {}
        for lst, _, line_no, name in self.names:
            last[name] = max(last.get(name, (lst, line_no)), (lst, line_no))
        self.label = {name: label_at.get(at) for name, at in last.items()}
        self.newest = {}
        for r in table(folder, "dump_files"):
            if r["content"] is not None and (
                r["path"] not in self.newest or r["generation"] > self.newest[r["path"]][0]
            ):
                self.newest[r["path"]] = (r["generation"], r["content"])
        self.train_names = {name for _, kind, _, name in self.names if kind == "train"}
        self.test_names = {name for _, kind, _, name in self.names if kind == "test"}
        self.csv = self._csv_labels(table(folder, "label_pairs"))

    @staticmethod
    def _csv_labels(rows):
        files = defaultdict(list)
        for r in rows:
            files[r["file_name"]].append(r)
        best = {}
        for file_name, lines in files.items():
            fields = [r["line"].split(",") for r in lines]
            if any(len(f) != 2 for f in fields):
                continue
            for r, (key, value) in zip(lines, fields):
                at = (file_name, r["line_no"])
                k = strip(key)
                if k not in best or at > best[k][0]:
                    best[k] = (at, strip(value))
        return {k: v for k, (_, v) in best.items()}

    def doc(self, name, kind="bytes"):
        hit = self.newest.get(f"{family.BUCKET.rstrip('/')}/{kind}/{name}.{kind}")
        return None if hit is None else hit[1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_root):
    return Feed(os.path.join(data_root, request.param))


def check(spark, feed, job, train, label_map, kind="bytes", **params):
    model = Brute(train, label_map, **params)
    want, close = {}, set()
    for name in feed.test_names:
        text = feed.doc(name, kind)
        p = None if text is None else model.predict(text)
        if p is not None:
            want[name] = p[0]
            if close_call(p[1]):
                close.add(name)
    got = {r.doc_id: r.prediction for r in job(spark, feed.folder).collect()}
    assert got.keys() == want.keys()
    assert not [k for k in want if got[k] != want[k] and k not in close]
    return want


def positional(feed, kind):
    labelled = [n for n in feed.train_names if feed.label[n] is not None]
    train = [(feed.label[n], feed.doc(n, kind)) for n in labelled if feed.doc(n, kind) is not None]
    return train, [feed.label[n] for n in labelled]


@pytest.mark.parametrize(
    "job,kind,params",
    [
        (family.predict_family, "bytes", {"n": 1, "vsize": 256.0}),
        (family.predict_family_hex_bigram, "bytes", {"n": 2, "vsize": 65536.0, "keep": hex_byte}),
        (family.predict_family_asm, "asm", {"n": 1, "vsize": 256.0}),
    ],
    ids=["unigram", "hex_bigram", "asm"],
)
def test_positional_label_predictions(spark, feed, job, kind, params):
    train, label_map = positional(feed, kind)
    want = check(spark, feed, job, train, label_map, kind, **params)
    if kind == "bytes":
        assert want


def test_csv_label_predictions(spark, feed):
    train = [(feed.csv[n], feed.doc(n)) for n in feed.train_names if n in feed.csv and feed.doc(n) is not None]
    check(spark, feed, family.predict_family_csv_labels, train, list(feed.csv.values()), n=1, vsize=256.0)
