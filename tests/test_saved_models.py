"""Models that describe themselves, and explanations of their predictions."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gramweave.functions.text import hex_byte
from gramweave.operators import classifier as nb
from gramweave.operators.explain import explain_predictions, gram_contributions
from tests.brute import Brute, grams


@pytest.fixture(scope="module")
def corpus():
    """Made-up hex dumps with addresses; class "03" has a label but no gram."""
    rng = random.Random(4)
    tokens = [f"{i:02X}" for i in range(12)] + ["??", "00401000", "ff", "FF"]
    train = [(f"d{i}", rng.choice(["1", "2", "3"]), " ".join(rng.choices(tokens, range(1, 17), k=rng.randint(3, 40)))) for i in range(30)]
    train += [("short", "03", "?? 00"), ("none", "03", None)]
    test = [(f"t{i}", " ".join(rng.choices([*tokens, "AB"], k=rng.randint(1, 30)))) for i in range(20)] + [("e", ""), ("n", None)]
    return train, test


@pytest.fixture(scope="module")
def frames(spark, corpus):
    return spark.createDataFrame(corpus[0], "doc_id string, label string, text string"), spark.createDataFrame(corpus[1], "doc_id string, text string")


def is_hex(token):
    return len(token) == 2 and all(c in "0123456789abcdefABCDEF" for c in token)


def test_explanations_add_up_to_the_lead(spark, corpus, frames):
    train, test = corpus
    model = nb.fit(frames[0], n=2, token_filter=hex_byte)
    brute = Brute([(label, text) for _, label, text in train], [label for _, label, _ in train], n=2, keep=is_hex)

    def loglik(label, gram):
        return math.log((brute.w.get((label, gram), 0.0) + 1) / brute.denom[label])

    want, leads = {}, {}
    for doc_id, text in test:
        if scores := brute.predict(text):
            (top, first), (next_score, second) = scores[1][:2]
            leads[doc_id] = (top - brute.prior[first]) - (next_score - brute.prior[second])
            found = Counter(grams(text, 2, is_hex))
            gains = {g: (n, round(n * (loglik(first, g) - loglik(second, g)), 9)) for g, n in found.items()}
            ranked = sorted(gains, key=lambda g: (-gains[g][1], g))[:10]
            want |= {(doc_id, i): (first, second, gains[g][1]) for i, g in enumerate(ranked, 1)}
    got = {(r.doc_id, r["rank"]): r for r in explain_predictions(model, frames[1]).collect()}
    assert got.keys() == want.keys()
    for key, (first, second, gain) in want.items():
        assert (got[key].prediction, got[key].runner_up) == (first, second)
        assert math.isclose(got[key].contribution, gain, abs_tol=2e-9)
    sums = gram_contributions(model, frames[1]).groupBy("doc_id").agg(F.sum("contribution").alias("s")).collect()
    assert all(math.isclose(r.s, leads[r.doc_id], abs_tol=1e-6) for r in sums) and len(sums) == len(leads)
    alone = nb.fit(frames[0].where("label = '1'"), n=1)
    assert explain_predictions(alone, frames[1]).count() == 0


def test_one_gram_table_serves_all_alphas(frames):
    train, test = frames
    alphas = [0.1, 1.0, 7.0]
    together = nb.fit(train, alpha=alphas)
    assert together.grams.count() == nb.fit(train).grams.count()
    got = nb.predict(together, test).collect()
    looked_up = nb.lookup_likelihood(together, test).collect()
    for alpha in alphas:
        single = nb.fit(train, alpha=alpha)
        assert {(r.doc_id, r.prediction) for r in got if r.alpha == alpha} == {tuple(r) for r in nb.predict(single, test).collect()}
        own = {(r.doc_id, r.gram, r.label): (r.loglik, r.seen) for r in nb.lookup_likelihood(single, test).collect()}
        mine = {(r.doc_id, r.gram, r.label): (r.loglik, r.seen) for r in looked_up if r.alpha == alpha}
        assert mine.keys() == own.keys()
        assert all(math.isclose(mine[k][0], own[k][0], abs_tol=1e-9) and mine[k][1] == own[k][1] for k in own)
