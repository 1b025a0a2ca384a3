"""Filter audit, distribution rules and ranked search against brute force, on small invented texts with odd rows."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from gramweave.llm import divergence, queries, ranked_search
from gramweave.llm.filter_audit import audit_filters
from gramweave.llm.ranked_search import rank_documents, share_sums

WORD = re.compile("[^\x20\x09-\x0d]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def write(spark, scratch, **tables):
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.fixture(scope="module")
def documents():
    """Invented documents: copies, null and empty texts, marks, capitals, odd white space, repeated rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [None, "", " \n\x0b", "a\x1cb a b", "X" * 500, "one two three " * 90, "ü" * 70_000]
    for i in range(70):
        own = rng.choices(words if i % 3 else words[:9], k=rng.choice([5, 60, 199, 200, 260]))
        own += ["A"] * (i % 4 * 4) + ["#"] * (i % 5 == 0)
        texts.append(rng.choice(" \t\n").join(own))
    texts += [*texts[:40], *texts[5:9]] + [texts[20]] * 30
    rows = [(i * 7 % 1009, t, "en", [None, "", "s1", "s2"][i % 4], 3) for i, t in enumerate(texts)]
    return [*rows, rows[30], rows[30], rows[8]]


DOCS = "doc_id long, text string, lang string, source string, failed int"


def failures(rows):
    first = {}
    for doc_id, text, *_ in rows:
        key = text or ""
        first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        yield {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id > first[text],
        }


def test_filter_audit(spark, scratch, documents):
    labels = [(r[0], r[0] % 2, r[0] % 3 // 2) for r in documents[::2] if r[0] != documents[30][0]]
    labels = sorted(set(labels)) + [(5_000, 1, 1)]
    folder = write(spark, scratch, documents=(documents, DOCS), labels=(labels, "doc_id long, quality int, toxic int"))
    good, toxic = ({d for d, *flags in labels if flags[i] == 1} for i in range(2))
    want = {}
    rows = list(zip(documents, failures(documents), strict=True))
    for part in ("", "s1", "s2"):
        own = [(doc[0], fails) for doc, fails in rows if (doc[3] or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, fails in left if fails[name]]
                left = [(d, fails) for d, fails in left if not fails[name]]
                total[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(fails[name] for _, fails in own) - len(gone),
                    sum(fails[name] and sum(fails.values()) == 1 for _, fails in own),
                    sum(d in good for d in gone),
                    sum(d in toxic for d in gone),
                ]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    got = queries.audit_document_filters(spark, folder).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want and len(got) == 3 * 600


def test_filter_audit_of_odd_input(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (2, "a"), (3, "a"), (1, None), (4, "")], "doc_id long, text string")
    got = audit_filters(docs, {"never": F.lit(None).cast("boolean")}, F.lit("all"), copies="copy").collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed) for r in got} == {
        ("nevercopy", 1): (6, 0), ("nevercopy", 2): (4, 2), ("copynever", 1): (4, 2), ("copynever", 2): (4, 0),
    }
    assert audit_filters(docs.limit(0), {"x": F.lit(True)}, F.lit("all")).count() == 0
    with pytest.raises(ValueError, match="between 1 and"):
        audit_filters(docs, {}, F.lit("all"))


def counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_of_distributions(spark, documents):
    got = divergence.rate_distributions(spark.createDataFrame(documents, DOCS))
    columns = ["doc_id", *divergence.COUNTS, "base_failed"]
    assert Counter(map(tuple, got.select(columns).collect())) == Counter((d, *counts(t)) for d, t, *_ in documents)
    assert got.where("base_failed and kept").count() == 0
    assert divergence.rate_distributions(spark.createDataFrame([], DOCS)).count() == 0


def test_distance(spark):
    pairs = [([1.0, 0.0], [0.0, 1.0], 1.0), ([0.5, 0.5], [0.5, 0.5], 0.0), ([1.0, 0.0], [0.5, 0.5], 0.557923)]
    got = spark.createDataFrame(pairs, "p array<double>, q array<double>, d double")
    assert all(abs(r.x - r.d) < 1e-6 for r in got.select("d", divergence.distance(F.col("p"), F.col("q")).alias("x")).collect())


def test_distributions_tell_junk_from_prose(spark, sf001):
    """Labels are only used here; junk is what they rate as poor."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rated = queries.rate_document_distributions(spark, sf001).where("n_words >= 50").join(labels, "doc_id")
    kept = {r.quality: r.share for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def ranking(documents, items, k):
    docs = [(d, Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(t or ""))) for d, t, *_ in documents]
    docs = [(d, own, own.total()) for d, own in docs if own]
    n_docs, n_terms = len(docs), sum(n for *_, n in docs)
    df = Counter(t for _, own, _ in docs for t in own)
    for item_id, text in items:
        found = {re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")}
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in found}
        scores = []
        for d, own, n in docs:
            m = 100 - 50 + (50 * n * n_docs) // n_terms
            score = sum(w * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t, w in weights.items() if t in own)
            if score > 0:
                scores.append((-score, d))
        yield from ((item_id, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block", [1000, 5])
def test_ranked_search(spark, documents, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(ranked_search, "SLICE_ROWS", 16)
    words = sorted({w for _, t, *_ in documents for w in (t or "").split()})
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices(words[:40] + words[i * 9 : i * 9 + 9], k=25)).swapcase()) for i in range(12)]
    items += [(100, None), (101, "!?"), (102, "nowhere"), (103, items[0][1])]
    got = rank_documents(spark.createDataFrame(documents, DOCS), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == sorted(ranking(documents, items, 7))


def test_ranked_search_of_odd_input(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (1, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "A"), ("x", "b"), (None, "c c")], "item_id string, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, items).collect()]
    assert Counter(got) == Counter([("x", 1, 1), ("x", 2, 2), ("x", 3, None), (None, 1, 3)])
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_add_up_every_term_once():
    rng = random.Random(2)
    items = [set(rng.sample(range(60), rng.randint(0, 30))) for _ in range(40)]
    sums, parts = share_sums(items)
    whole = []
    for members in sums:
        whole.append([t for m in members for t in ([-1 - m] if m < 0 else whole[m])])
    for own, sums_of_item in zip(items, parts, strict=True):
        assert sorted(t for s in sums_of_item for t in whole[s]) == sorted(own)
    additions = sum(len(x) - 1 for x in [*sums, *parts] if x)
    assert additions < 0.8 * sum(len(x) - 1 for x in items if x)
