"""Jobs on the training samples against plain Python: refitted models, entropies and past months."""

import math
import os
import random
from collections import defaultdict

import pytest

from gramweave.operators import classifier as nb
from gramweave.operators.leave_one_out import leave_one_out_scores
from tests.brute import Brute, grams
from tests.test_brute_family import Feed

DOCS = "doc_id string, label string, text string"


@pytest.fixture(scope="module")
def samples():
    """Made-up samples with a rare class, a class of one, shared and unique grams, and texts without any."""
    rng = random.Random(9)
    rows = [(f"d{i}", c, " ".join(rng.choices(c * 3 + "xyz" + "uvw" * (i % 3), k=rng.randint(1, 12)))) for i, c in enumerate("aaaabbbbbcc" * 2)]
    return [*rows, ("only", "e", "x own own"), ("copy1", "f", "q q"), ("copy2", "f", "q q"), ("empty", "a", " "), ("null", "g", None)]


def test_leave_one_out_equals_a_new_fit(spark, samples):
    docs = spark.createDataFrame(samples, DOCS)
    got = defaultdict(dict)
    for r in leave_one_out_scores(nb.fit(docs), docs).collect():
        got[r.doc_id][r.label] = r.score
    for i, (doc_id, _, text) in enumerate(samples):
        rest = samples[:i] + samples[i + 1 :]
        want = Brute([(c, t) for _, c, t in rest], [c for _, c, _ in rest]).scores(text)
        assert got.get(doc_id, {}).keys() == (want or {}).keys()
        assert all(math.isclose(got[doc_id][c], s, abs_tol=1e-8) for c, s in (want or {}).items())
