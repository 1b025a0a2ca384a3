"""Hex-dump token jobs, model tables and term weights against plain Python at scale 0.01."""

import math
import os
import string
from collections import Counter

import pytest

from gramweave.plans import landing, language, language_sql
from tests.brute import Brute, table
from tests.oracle import duck

HEX = set(string.hexdigits)


@pytest.fixture(scope="module")
def hex_docs(sf001):
    """Newest landed body of every bytes path, keyed by base name without '.bytes'."""
    newest = {}
    for r in table(sf001, "dump_files"):
        if r["content"] is None or "/bytes/" not in r["path"]:
            continue
        if r["path"] not in newest or r["generation"] > newest[r["path"]]["generation"]:
            newest[r["path"]] = r
    out = {}
    for path, r in newest.items():
        name = os.path.basename(path).strip()
        out[name[: -len(".bytes")] if name.endswith(".bytes") else name] = r["content"]
    return out


def kept(text):
    return [t for t in text.split() if len(t) == 2 and set(t) <= HEX]


def test_filter_tokens_and_occurrences(spark, sf001, hex_docs):
    got = Counter((r.doc_id, r.pos, r.token) for r in landing.filter_tokens(spark, sf001).collect())
    want = Counter((d, i, t) for d, text in hex_docs.items() for i, t in enumerate(kept(text)))
    assert got == want
    got = Counter((r.doc_id, r.gram) for r in landing.ngram_occurrences(spark, sf001).collect())
    want = Counter()
    for d, text in hex_docs.items():
        k = kept(text)
        want.update((d, f"{a} {b}") for a, b in zip(k, k[1:]))
    assert got == want


def test_approx_top_grams_bounds(spark, sf001, hex_docs):
    counts = Counter()
    for text in hex_docs.values():
        k = kept(text)
        counts.update(f"{a} {b}" for a, b in zip(k, k[1:]))
    n = sum(counts.values())
    got = {r.gram: r.est_count for r in landing.approx_top_grams(spark, sf001).collect()}
    assert {g for g, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert not {g for g in got if counts[g] < 0.0025 * n}
    assert all(abs(c - counts[g]) <= 0.0005 * n for g, c in got.items())


def lang_model(sf001, alpha, vsize=256.0):
    docs = table(sf001, "documents")
    train = [(d["lang"], d["text"]) for d in docs if d["doc_id"] % 5 != 0 and d["lang"] is not None]
    return Brute(train, [lab for lab, _ in train], alpha=alpha, vsize=vsize)


def test_likelihood_tables(spark, sf001):
    m = lang_model(sf001, 1.0)
    rows = language.likelihoods_log(spark, sf001).collect()
    assert {(r.label, r.gram) for r in rows} == set(m.w)
    for r in rows:
        w = m.w[(r.label, r.gram)]
        assert math.isclose(r.weight, w, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.loglik, math.log((w + 1.0) / m.denom[r.label]), rel_tol=1e-9)
        assert math.isclose(r.unseen_loglik, math.log(1.0 / m.denom[r.label]), rel_tol=1e-9)
    plain = language.likelihoods_plain(spark, sf001).collect()
    sums = Counter()
    for r in plain:
        sums[r.label] += r.p
        assert r.unseen_p == 0.0
        assert math.isclose(r.p, m.w[(r.label, r.gram)] / r.total_weight, rel_tol=1e-9, abs_tol=1e-15)
    assert all(math.isclose(s, 1.0, rel_tol=1e-9) for s in sums.values())


def test_weight_terms_is_tf_times_document_idf(spark, sf001):
    sql = f"""SELECT t.doc_id, t.gram, t.tf, i.idf, t.tf * i.idf AS weight
              FROM ({language_sql.TERM_FREQUENCIES_SQL}) t JOIN ({language_sql.IDF_BY_DOCUMENT_SQL}) i USING (gram)"""
    cols, rows = duck(sf001, sql)
    want = {(r[0], r[1]): r for r in rows}
    got = language.weight_terms(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.doc_id, r.gram)]
        assert r.tf == w[2] and math.isclose(r.idf, w[3], rel_tol=1e-12, abs_tol=1e-15)
        assert math.isclose(r.weight, w[4], rel_tol=1e-12, abs_tol=1e-15)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rekey_keeps_every_occurrence_or_fails(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    quality = {r["doc_id"]: r["quality"] for r in table(tables, "labels")}
    docs = [d for d in table(tables, "documents") if d["doc_id"] in quality]
    missing = [d["doc_id"] for d in docs if quality[d["doc_id"]] is None and (d["text"] or "").split()]
    job = language.rekey(spark, tables)
    if missing:
        with pytest.raises(Exception, match="no label"):
            job.collect()
        return
    want = Counter((quality[d["doc_id"]], t) for d in docs for t in (d["text"] or "").split())
    assert Counter((r.label, r.gram) for r in job.collect()) == want


def test_approx_vocabulary_within_bound(spark, sf001):
    from pyspark.sql import functions as F

    from gramweave.plans import family
    from gramweave.operators import grams as gr

    d = family.family_data(family.feed(spark, sf001))
    exact = {
        r.label: r.n
        for r in gr.ngram_occurrences(d.train, 2, keep=["label"])
        .groupBy("label")
        .agg(F.count_distinct("gram").alias("n"))
        .collect()
    }
    got = {r.label: r.approx_distinct for r in landing.approx_vocabulary_size(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for label, n in exact.items():
        if n < 100:
            assert got[label] == n
        else:
            assert abs(got[label] - n) <= 0.05 * n
