"""Ranks all documents for many search texts at once.

A document's score for a search text is the sum of what its terms add, so search texts
that share terms share parts of their sums. The sets of terms that several search texts
have in common are found first. Each document adds up such a set once, and the search
texts are then put together from these sums.

Documents are read once to count the terms that are searched for. All scores are 64-bit
integers, so they don't depend on the order of adding or on how rows are spread.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.operators.ranking import top_k
from gramweave.session import materialize

#: Search texts whose terms are looked for in one pass over the documents; more take further passes.
BLOCK_ITEMS = 1_000
#: Sets of terms are shared between search texts of up to this many sets; longer ones add up all of their own.
MAX_SHARED = 500
#: Documents scored at once in a task.
SLICE_ROWS = 256
#: Lower-case letters A-Z; everything in ASCII but letters and digits separates terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def share_sums(items: Sequence[set[int]]) -> tuple[list[tuple[int, ...]], list[list[int]]]:
    """A plan that adds up the terms of all ``items`` with few additions.

    Returns the sums and, for each item, the sums that make it up. A sum is a tuple of
    numbers: those below 0 are terms (term t is -1 - t), the others are earlier sums.
    Terms that occur in exactly the same items become one sum. Then the two sums that
    most items have in common are joined to one, as long as two items share a pair.
    """
    holders = defaultdict(list)
    for i, own in enumerate(items):
        for term in sorted(own):
            holders[term].append(i)
    alike = defaultdict(list)
    for term, own in holders.items():
        alike[tuple(own)].append(-1 - term)
    sums: list[tuple[int, ...]] = []
    parts: list[set[int]] = [set() for _ in items]
    for own, members in alike.items():
        for i in own:
            parts[i].add(len(sums))
        sums.append(tuple(members))

    shared = {i: set(own) for i, own in enumerate(alike) if len(own) > 1}
    for i, own in enumerate(parts):
        if len(own & shared.keys()) > MAX_SHARED:
            for s in own & shared.keys():
                shared[s].discard(i)
    pairs = Counter()
    for i, own in enumerate(parts):
        pairs.update(combinations(sorted(s for s in own if i in shared.get(s, ())), 2))
    heap = [(-n, pair) for pair, n in pairs.items() if n > 1]
    heapq.heapify(heap)
    while heap:
        n, (a, b) = heapq.heappop(heap)
        both = shared[a] & shared[b]
        if len(both) < 2:
            continue
        if len(both) < -n:  # Some items have lost the pair to another one since.
            heapq.heappush(heap, (-len(both), (a, b)))
            continue
        joined, near = len(sums), Counter()
        sums.append((a, b))
        for i in both:
            parts[i] -= {a, b}
            near.update(s for s in parts[i] if i in shared.get(s, ()))
            parts[i].add(joined)
        shared[a] -= both
        shared[b] -= both
        shared[joined] = both
        for other, count in near.items():
            if count > 1:
                heapq.heappush(heap, (-count, (other, joined)))
    return sums, [sorted(own) for own in parts]


def _count(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of each document, and the searched terms in it with their counts."""
    for batch in batches:
        lengths, found, counts, ends = [], [], [], [0]
        for text in batch.column(1):
            own = terms(text.as_py())
            seen = Counter(map(numbers.get, own))
            seen.pop(None, None)
            lengths.append(len(own))
            found.extend(seen)
            counts.extend(seen.values())
            ends.append(len(found))
        offsets = pa.array(ends, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (found, counts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])


class _Scorer:
    """Adds up scores of documents for all items and keeps the best of each item."""

    def __init__(self, items: Sequence[set[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.sums, self.parts = share_sums(items)
        self.weights, self.n_docs, self.n_terms, self.k = weights, n_docs, n_terms, k

    def score(self, lengths: np.ndarray, sizes: np.ndarray, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Scores by item and document; ``found`` holds the terms of all documents in a row, ``sizes`` how many each has."""
        norm = 50 + (50 * lengths * self.n_docs) // max(1, self.n_terms)
        docs = np.repeat(np.arange(len(lengths)), sizes)
        added = np.zeros((len(self.weights), len(lengths)), np.int64)
        added[found, docs] = self.weights[found] * ((1_000_000_000 * counts) // (1_000 * counts + 20 * norm[docs]))
        totals = np.zeros((len(self.sums), len(lengths)), np.int64)
        for i, members in enumerate(self.sums):
            for m in members:
                totals[i] += added[-1 - m] if m < 0 else totals[m]
        return np.stack([totals[own].sum(axis=0) for own in self.parts])

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, doc, score = (np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(self.parts), np.int64)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                ids, lengths, found, counts = batch.slice(at, SLICE_ROWS).columns
                values = [c.flatten().to_numpy().astype(np.int64) for c in (found, counts)]
                new = self.score(lengths.to_numpy(), found.value_lengths().to_numpy(), *values)
                items, docs = np.nonzero(new >= least[:, None])
                if not len(items):
                    continue
                own = ids.cast(pa.int64()).fill_null(NO_ID).to_numpy()
                item, doc, score = np.append(item, items), np.append(doc, own[docs]), np.append(score, new[items, docs])
                order = np.lexsort((doc, -score, item))
                item, doc, score = item[order], doc[order], score[order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                last = place == self.k - 1
                least[item[last]] = score[last]
                item, doc, score = (x[place < self.k] for x in (item, doc, score))
        ids = pa.array(doc, pa.int64(), mask=doc == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), ids, pa.array(score)], ["item", "doc_id", "score"])


def _search_block(docs: DataFrame, items: Sequence[set[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents for each item, as (item, doc_id, score, rank); ``item`` is the position in ``items``."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    counted = materialize(
        docs.mapInArrow(lambda b: _count(b, numbers), "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")
    )
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row for each searched term
    weights = np.zeros(len(numbers), np.int64)
    for term, df in holders:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    scorer = _Scorer([{numbers[t] for t in own} for own in items], weights, n_docs, n_terms, k)
    best = counted.mapInArrow(scorer.best, "item int, doc_id long, score long")
    return top_k(best, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, salt="doc_id")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each search text: item_id, rank, doc_id and score.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A
    term adds the more to a score, the rarer it is among documents and the larger its part in
    the document is. Rank 1 is the highest score; of equal scores, the smaller
    ``doc_id`` comes first and rows without one last. Only scores above 0 count, so an item can
    have fewer than ``k`` rows or none.

    Null texts have no terms. Rows of ``items`` with equal ids are one search text. Repeated rows of
    ``docs`` are documents of their own. The terms of up to ``BLOCK_ITEMS`` search texts at a time
    are sent to the tasks.
    """
    spark = docs.sparkSession
    docs, items = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), items.select("item_id", "text")
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    ids = items.select("item_id").schema
    out = None
    for block in range(blocks):
        own: dict[object, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(item_id, set()).update(terms(text))
        searched = {item_id: found for item_id, found in own.items() if found}
        if searched:
            names = spark.createDataFrame(
                [(i, item_id) for i, item_id in enumerate(searched)], f"item int, item_id {ids['item_id'].dataType.simpleString()}"
            )
            ranked = _search_block(docs, list(searched.values()), k).join(names, "item").select("item_id", "rank", "doc_id", "score")
            out = ranked if out is None else out.unionByName(ranked)
    if out is None:
        return spark.createDataFrame([], f"item_id {ids['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return out
