"""A plain-Python Naive Bayes written straight from the model's formulas, for checking the jobs."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def grams(text: str | None, n: int, keep=None) -> list[str]:
    toks = (text or "").split()
    if keep is not None:
        toks = [t for t in toks if keep(t)]
    return [" ".join(toks[i : i + n]) for i in range(len(toks) - n + 1)]


class Brute:
    """fit on (label, text) rows and a label list for the priors; score documents."""

    def __init__(self, train, label_map, n=1, alpha=1.0, vsize=None, keep=None):
        self.n, self.alpha, self.keep = n, alpha, keep
        v = float(256**n) if vsize is None else vsize
        tf = Counter()
        for label, text in train:
            for g in grams(text, n, keep):
                tf[(label, g)] += 1
        total = sum(tf.values())
        df = Counter(g for (_, g) in tf)
        self.w = {k: c * math.log(total / df[k[1]]) for k, c in tf.items()}
        t = defaultdict(float)
        for (label, _), w in self.w.items():
            t[label] += w
        self.denom = {c: t[c] + alpha * v for c in t}
        counts = Counter(label_map)
        self.prior = {c: counts[c] / len(label_map) for c in counts}
        self.classes = sorted(t)
        self.vocab = {g for (_, g) in tf}

    def scores(self, text):
        x = Counter(grams(text, self.n, self.keep))
        if not x:
            return None
        out = {}
        for c in self.classes:
            s = self.prior.get(c, 0.0)
            for g, k in x.items():
                w = self.w.get((c, g))
                num = self.alpha if w is None else w + self.alpha
                s += k * math.log(num / self.denom[c])
            out[c] = s
        return out

    def predict(self, text):
        """(best label, sorted [(score, label)]) or None; ties go to the smallest label."""
        s = self.scores(text)
        if s is None:
            return None
        ranked = sorted(((-v, c) for c, v in s.items()))
        return ranked[0][1], [(-v, c) for v, c in ranked]


def close_call(ranked, tol=1e-9) -> bool:
    """Whether the top two scores are too close for floating-point order to decide."""
    return len(ranked) > 1 and abs(ranked[0][0] - ranked[1][0]) <= tol * max(1.0, abs(ranked[0][0]))
