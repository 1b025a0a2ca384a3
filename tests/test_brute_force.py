"""Language and label jobs against a plain-Python model at scale 0.01."""

import math
from collections import Counter

import pytest

from gramweave.plans import language
from tests.brute import Brute, close_call, grams, table


@pytest.fixture(scope="module")
def docs(sf001):
    return table(sf001, "documents")


@pytest.fixture(scope="module")
def labels(sf001):
    return table(sf001, "labels")


def lang_split(docs):
    train = [(d["lang"], d["text"]) for d in docs if d["doc_id"] % 5 != 0 and d["lang"] is not None]
    test = [d for d in docs if d["doc_id"] % 5 == 0]
    return train, test


def same_predictions(got: dict, model: Brute, test: list[dict]):
    want, close = {}, set()
    for d in test:
        p = model.predict(d["text"])
        if p is None:
            continue
        want[d["doc_id"]] = p[0]
        if close_call(p[1]):
            close.add(d["doc_id"])
    assert got.keys() == want.keys()
    wrong = [k for k in want if got[k] != want[k] and k not in close]
    assert not wrong, wrong[:5]


def test_predict_lang_bigram(spark, sf001, docs):
    train, test = lang_split(docs)
    model = Brute(train, [lab for lab, _ in train], n=2)
    got = {r.doc_id: r.prediction for r in language.predict_lang_bigram(spark, sf001).collect()}
    same_predictions(got, model, test)


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_binary_labels(spark, sf001, docs, labels, label):
    label_map = {r["doc_id"]: r[label] for r in labels if r["doc_id"] % 5 != 0 and r[label] is not None}
    train = [(label_map[d["doc_id"]], d["text"]) for d in docs if d["doc_id"] in label_map]
    model = Brute(train, list(label_map.values()))
    labelled = {r["doc_id"] for r in labels}
    test = [d for d in docs if d["doc_id"] % 5 == 0 and d["doc_id"] in labelled]
    job = language.predict_quality if label == "quality" else language.predict_toxic
    got = {r.doc_id: r.prediction for r in job(spark, sf001).collect()}
    same_predictions(got, model, test)


def test_score_margin_and_unseen_share(spark, sf001, docs):
    train, test = lang_split(docs)
    model = Brute(train, [lab for lab, _ in train])
    margins = {r.doc_id: r for r in language.score_margin(spark, sf001).collect()}
    for d in test:
        p = model.predict(d["text"])
        if p is None:
            assert d["doc_id"] not in margins
            continue
        r = margins[d["doc_id"]]
        (s1, c1), (s2, c2) = p[1][0], p[1][1]
        assert math.isclose(r.score, s1, rel_tol=1e-9)
        assert math.isclose(r.runner_up_score, s2, rel_tol=1e-9)
        assert math.isclose(r.margin, s1 - s2, rel_tol=1e-6, abs_tol=1e-9)
        if not close_call(p[1]):
            assert (r.prediction, r.runner_up) == (c1, c2)
    shares = {r.doc_id: r for r in language.unseen_gram_share(spark, sf001).collect()}
    for d in test:
        g = grams(d["text"], 1)
        if not g:
            assert d["doc_id"] not in shares
            continue
        unseen = sum(1 for x in g if x not in model.vocab)
        r = shares[d["doc_id"]]
        assert (r.n_grams, r.n_unseen) == (len(g), unseen)
        assert math.isclose(r.unseen_share, unseen / len(g))


def accuracy_of(model, rows):
    matches = total = 0
    for d in rows:
        p = model.predict(d["text"])
        if p is None:
            continue
        total += 1
        matches += d["lang"] is not None and p[0] == d["lang"]
    return matches, total


def test_candidates_and_lookups(spark, sf001, docs):
    train, test = lang_split(docs)
    model = Brute(train, [lab for lab, _ in train])
    test = [d for d in test if grams(d["text"], 1)]
    pairs = {(r.doc_id, r.label) for r in language.candidate_classes(spark, sf001).collect()}
    assert pairs == {(d["doc_id"], c) for d in test for c in model.classes}
    rows = language.lookup_likelihood(spark, sf001).collect()
    assert len(rows) == sum(len(set(grams(d["text"], 1))) for d in test) * len(model.classes)
    counts = {d["doc_id"]: Counter(grams(d["text"], 1)) for d in test}
    for r in rows:
        w = model.w.get((r.label, r.gram))
        assert r.seen == (w is not None)
        assert r.tf == counts[r.doc_id][r.gram]
        want = math.log(((w or 0.0) + 1.0 if r.seen else 1.0) / model.denom[r.label])
        assert math.isclose(r.loglik, want, rel_tol=1e-9)
