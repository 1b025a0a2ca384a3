"""Removes long byte strings that occur more than once in a corpus.

Equal strings must meet without comparing all text with all text. Every window of
``length`` bytes has an anchor: the short gram in it with the smallest hash. Equal
windows have equal anchors, so windows are dealt to shards by anchor, as contexts:
the stretch of text that all consecutive windows with one anchor cover. Anchors
that occur once, which is most of a corpus, end there. Within a shard a suffix array
puts equal windows next to each other. An anchor whose contexts have more text than a
shard holds is not searched in one place: its windows are hashed and counted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.session import materialize

LENGTH = 400
#: Anchors have 2 ** 6 bytes, or fewer where the strings looked for are short. Longer ones rarely recur by chance.
GRAM_BITS = 6
#: Bytes of a shard; positions and ranks of a shard take 21 bits each.
SHARD_BYTES = 1 << 21
INDEX_BITS = np.uint64(21)
#: Windows of one context at most; only monotonous text has longer stretches with one anchor.
CONTEXT_WINDOWS = 1 << 15
#: Windows that leave a task as one batch.
BATCH_WINDOWS = 1 << 15
SPANS = "array<struct<start: int, end: int>>"


def anchors(data: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(hash of the anchor, number of its places, first and last start) for all windows in order.

    Where a gram repeats, as in a run of one character, the windows around all its
    places are one stretch.
    """
    if len(data) < length:
        return []
    doublings = min(GRAM_BITS, max(1, 3 * length // 4).bit_length() - 1)
    h = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    for step in (1 << i for i in range(doublings)):
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:]
        h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    # The smallest value of (hash, position) in a window is its leftmost smallest hash.
    least = (h & ~np.uint64(0xFFFFFFFF)) | np.arange(len(h), dtype=np.uint64)
    width, grams = 1, length - (1 << doublings) + 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if grams > width:
        least = np.minimum(least[: width - grams], least[grams - width :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchor = h[at]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    moves = np.cumsum(np.concatenate([[False], at[1:] != at[:-1]]))
    places = (moves[last] - moves[first] + 1).tolist()
    return [
        (value, n, start, min(start + CONTEXT_WINDOWS - 1, end))
        for value, n, begin, end in zip(anchor[first].view(np.int64).tolist(), places, first.tolist(), last.tolist(), strict=True)
        for start in range(begin, end + 1, CONTEXT_WINDOWS)
    ]


def window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """For every position, the rank of the ``length`` bytes that start there; equal bytes, equal rank.

    Suffixes are first sorted by five bytes. Each refinement doubles the depth: it
    sorts suffixes that are still tied by the rank of the suffix behind them. The
    last one steps to exactly ``length`` bytes. Ranks are places in the suffix array.
    """
    n = len(data)
    position = np.arange(n, dtype=np.uint64)
    mask = (np.uint64(1) << INDEX_BITS) - np.uint64(1)
    padded = np.append(data, np.zeros(5, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(5):
        key = (key << np.uint64(8)) | padded[k : n + k]
    order = np.sort((key << INDEX_BITS) | position)
    rank = np.zeros(n, np.uint64)
    tied, depth = _rank(order, INDEX_BITS, np.zeros(n, np.uint64), rank, mask), 5
    while depth < length and len(tied):
        step = min(depth, length - depth)
        behind = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)] + np.uint64(1), np.uint64(0))
        # Tied suffixes keep their places in the suffix array; only their order changes.
        order = np.sort((rank[tied] << (INDEX_BITS * np.uint64(2))) | (behind << INDEX_BITS) | tied.astype(np.uint64))
        tied = _rank(order, INDEX_BITS, order >> (INDEX_BITS * np.uint64(2)), rank, mask)
        depth += step
    return rank.astype(np.int64)


def _rank(order: np.ndarray, bits: np.uint64, base: np.ndarray, rank: np.ndarray, mask: np.uint64) -> np.ndarray:
    """Sets the rank of the sorted suffixes and returns those that are still tied.

    ``base`` is the rank each had before; a new rank is that plus the place within the old tie.
    """
    at, values = (order & mask).astype(np.int64), order >> bits
    new = np.concatenate([[True], values[1:] != values[:-1]])
    begins = np.concatenate([[True], base[1:] != base[:-1]])
    places = np.arange(len(at))
    within = np.maximum.accumulate(np.where(new, places, 0)) - np.maximum.accumulate(np.where(begins, places, 0))
    rank[at] = base + within.astype(np.uint64)
    single = new & np.append(new[1:], True)
    return at[~single]


def repeated_starts(contexts: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """Starts in each context of windows that occur again in any context; ``copies`` counts the context itself."""
    sizes = np.array([len(c) for c in contexts])
    begins = np.cumsum(sizes) - sizes
    starts = np.concatenate([b + np.arange(s - length + 1) for b, s in zip(begins, sizes, strict=True)])
    classes = window_classes(np.frombuffer(b"".join(contexts), np.uint8), length)[starts]
    counts = np.repeat(copies, sizes - length + 1)
    ordered = np.argsort(classes, kind="stable")
    values = classes[ordered]
    heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    total = np.zeros(len(classes), np.int64)
    total[ordered] = np.repeat(np.add.reduceat(counts[ordered], heads), np.diff(np.append(heads, len(values))))
    return [np.flatnonzero(t > 1) for t in np.split(total, np.cumsum(sizes - length + 1)[:-1])]


def _runs(starts: np.ndarray, length: int) -> list[dict]:
    """Byte spans that windows at these ascending starts cover, as far as the starts are consecutive."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
    return [{"start": a, "end": b + length} for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``context`` and ``spans`` of repeated windows, found by counting the hashes of all windows.

    Each context is hashed by itself, so that those of one anchor can lie in any number of tasks.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "context", "copies", "start", "window"]
        out: list[tuple] = []
        for row in (tuple(c[i].as_py() for c in b.columns) for b in batches for i in range(len(b))):
            *own, data = row
            out += [(*own, i, xxhash.xxh3_128_digest(data[i : i + length])) for i in range(len(data) - length + 1)]
            if len(out) >= BATCH_WINDOWS:
                yield _batch(out, names)
                out = []
        yield _batch(out, names)

    def join_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield _batch([(a, c, _runs(np.sort(own), length)) for a, c, own in rows], ["anchor", "context", "spans"])

    windows = pieces.select("anchor", "context", "copies", "data").mapInArrow(
        split, "anchor long, context long, copies long, start long, window binary"
    )
    # Written, so that the join can divide the rows of a very frequent window among tasks.
    repeated = materialize(windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window"))
    starts = windows.join(repeated, "window").groupBy("anchor", "context").agg(F.collect_list("start").alias("starts"))
    return starts.mapInArrow(join_starts, f"anchor long, context long, spans {SPANS}")


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs that overlapping or touching spans cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (binary), ``removed`` (byte spans) and ``n_bytes`` for every row of ``docs``.

    Removes every byte that lies in a string of ``length`` bytes that also starts
    anywhere else, in the same or another document; strings are judged on the texts
    as given. Texts count as UTF-8; a null text is empty. Repeated rows are copies
    of each other, so both lose what they share. Other columns are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "doc_key", F.xxhash64("doc_id", "text")
    )

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                for anchor, places, first, last in anchors(data, length):
                    context = xxhash.xxh3_64_intdigest(data[first : last + length]) >> 1
                    out.append((key, anchor, context, places, first, last + length))
            yield _batch(out, ["doc_key", "anchor", "context", "places", "start", "end"])

    found = docs.select("doc_key", "text").mapInArrow(
        find_anchors, "doc_key long, anchor long, context long, places long, start long, end long"
    )
    found = materialize(found)
    contexts = found.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.max("places").alias("places"), F.min(F.struct("doc_key", "start", "end")).alias("at")
    )
    contexts = materialize(contexts)
    repeated = materialize(
        contexts.groupBy("anchor")
        .agg(F.sum(F.col("copies") * F.col("places")).alias("n"), F.sum(F.col("at.end") - F.col("at.start")).alias("size"))
        .where("n > 1")
        .select("anchor", (F.col("size") >= SHARD_BYTES).alias("large"))
    )
    wanted = (
        contexts.join(repeated, "anchor")
        .groupBy("at.doc_key")
        .agg(F.collect_list(F.struct("anchor", "context", "copies", "at.start", "at.end", "large")).alias("cuts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                rows = [(c["anchor"], c["context"], c["copies"], data[c["start"] : c["end"]], c["large"]) for c in cuts]
                yield _batch(rows, ["anchor", "context", "copies", "data", "large"])

    texts = docs.dropDuplicates(["doc_key"]).join(wanted, "doc_key").select("text", "cuts")
    pieces = texts.mapInArrow(cut, "anchor long, context long, copies long, data binary, large boolean")
    any_large = not repeated.where("large").isEmpty()
    if any_large:
        pieces = materialize(pieces)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fills shards with whole anchors and finds the repeated windows of each."""
        shard: list[tuple] = []
        size = 0
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, group in groupby(rows, key=itemgetter(0)):
            own = list(group)
            more = sum(len(r[3]) for r in own)
            if size + more >= SHARD_BYTES:
                yield from solve(shard)
                shard, size = [], 0
            shard += own
            size += more
        yield from solve(shard)

    def solve(shard: list[tuple]) -> Iterator[pa.RecordBatch]:
        if shard:
            starts = repeated_starts([r[3] for r in shard], [r[2] for r in shard], length)
            rows = [(r[0], r[1], s) for r, own in zip(shard, starts, strict=True) if (s := _runs(own, length))]
            yield _batch(rows, ["anchor", "context", "spans"])

    shards = pieces.where("not large").drop("large").repartition("anchor").sortWithinPartitions("anchor")
    verdicts = shards.mapInArrow(search, f"anchor long, context long, spans {SPANS}")
    if any_large:
        verdicts = verdicts.unionByName(count_windows(pieces.where("large"), length))
    verdicts = materialize(verdicts)
    spans = (
        found.join(verdicts, ["anchor", "context"])
        .select("doc_key", F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end"))).alias("spans"))
        .groupBy("doc_key")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, sizes = [], [], []
            for text, own in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, runs = text.encode(), merge_spans(own or [])
                borders = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in runs])
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, _SPANS), pa.array(sizes, pa.int64())],
                names=["doc_id", "kept", "removed", "n_bytes"],
            )

    return docs.join(spans, "doc_key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {dict(docs.dtypes)['doc_id']}, kept binary, removed {SPANS}, n_bytes long"
    )


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"data": pa.binary(), "window": pa.binary(), "spans": _SPANS, "large": pa.bool_()}
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], names=names)
