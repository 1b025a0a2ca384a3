"""Joins documents whose sets of word n-grams have a high Jaccard similarity, and groups them.

No link is missed. Every set belongs to two neighbouring bands of sizes, and two linked
sets have a band in common. In each band, sets are cut into parts by hash, into more
parts than two linked sets can have differences, so two linked sets share a whole part.
Sets that share parts form the candidate clusters of a band. Within a cluster, documents
meet in tiles of bounded size:
bitmap signatures bound the overlap of two sets from above, and sorted arrays are
intersected only where the bound allows a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gramweave.llm.components import connected_components
from gramweave.session import materialize

BITMAP_WORDS = 16
#: Most documents and n-grams of a tile, about.
TILE_ROWS = 16_000
TILE_GRAMS = 8_000_000
#: Texts taken out of an Arrow batch at once, to bound a worker's memory.
SLICE_ROWS = 256


class _WordHashes(dict):
    """64-bit hash of each word, remembered for words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams; of the whole sequence where it has fewer words."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    if not len(words):
        return hashes
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        grams = _mix(grams + hashes[k : len(hashes) - n + 1 + k])
    grams.sort()
    return grams[np.concatenate(([True], grams[1:] != grams[:-1]))]


def _set_key(grams: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(_mix(grams).sum() + np.uint64(len(grams))) % 2**63


def _size_band(size: int, threshold: int) -> int:
    """Sizes of linked sets are in the same band or in neighbouring ones."""
    return int(math.log(size) / math.log(100.1 / threshold))


def _part_keys(grams: np.ndarray, band: int, threshold: int) -> np.ndarray:
    """Keys of which two sets that link, but differ, have at least one in common in ``band``.

    ``differ`` is the most grams by which two linked sets can differ if both are in
    ``band`` or the one above. A set with too few filled parts, which happens to small
    ones, adds its first grams: two linked sets share one of those as well.
    """
    size, top = len(grams), int((100.1 / threshold) ** (band + 2)) + 1
    differ = 2 * top * (100 - threshold) // (100 + threshold)
    if not differ:
        return np.empty(0, np.uint64)
    parts = differ + differ // 16 + 2
    salt = np.uint64(2 * (band + 2))
    part = (_mix(grams) % np.uint64(parts)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, part, _mix(grams ^ salt))
    filled = np.flatnonzero(np.bincount(part, minlength=parts))
    keys = _mix(sums[filled] + filled.astype(np.uint64))
    if len(filled) <= min(differ, (100 - threshold) * size // threshold):
        keys = np.concatenate([keys, _mix(grams[: size - -(-threshold * size // 100) + 1] + salt + np.uint64(1))])
    return keys


def similar_documents(docs: DataFrame, n: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``text_key`` for every row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are left out. Two documents link
    when their sets of word ``n``-grams overlap by ``threshold`` percent of their
    union; ``component_id`` is the smallest ``doc_id`` reachable by links. Words are
    runs of characters other than ASCII white space, and A-Z count as a-z. Null,
    empty and blank texts have an empty set and link to nothing. Rows with the same
    ``doc_id`` stay separate rows. ``text_key`` is equal for equal sets.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            sets = [ngram_set(t or "", n) for t in batch["text"].to_pylist()]
            bands = [_size_band(len(s), threshold) if len(s) else None for s in sets]
            keys = [
                [_part_keys(s, b, threshold).view(np.int64) for b in (band, band - 1)] if len(s) else []
                for s, band in zip(sets, bands, strict=True)
            ]
            own = [_set_key(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(own, pa.int64()),
                 pa.array(bands, pa.int32()), pa.array(keys, pa.list_(pa.list_(pa.int64())))],
                names=["doc_id", "n_shingles", "text_key", "band", "parts"],
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, text_key long, band int, parts array<array<long>>"
    rows = materialize(docs.select("doc_id", "text").mapInArrow(prints, schema))
    # Equal sets are one node from here on, named by its smallest document.
    sets = materialize(
        rows.where("text_key is not null").groupBy("text_key").agg(
            F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"),
            F.max("band").alias("band"), F.max("parts").alias("parts"),
        )
    )
    in_bands = sets.select("text_key", "band", F.posexplode("parts").alias("below", "keys"))
    shared = in_bands.select(_node(F.col("band") - F.col("below")), F.explode("keys").alias("part"))
    by_part = Window.partitionBy("part").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    stars = shared.select(F.col("node").alias("a"), F.first("node").over(by_part).alias("b"))
    clusters = connected_components(stars)
    links = connected_components(_links(docs, sets, clusters, n, threshold))
    names = sets.select(F.col("text_key").alias("node"), F.col("doc_id").alias("first_id"))
    components = links.join(names, "node").select("node", "component", "first_id")
    least = components.groupBy("component").agg(F.min("first_id").alias("least_id"))
    found = names.join(components.select("node", "component"), "node", "left").join(least, "component", "left")
    found = found.select(F.col("node").alias("text_key"), F.coalesce("least_id", "first_id").alias("component_id"))
    return rows.drop("band", "parts").join(found, "text_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key"
    )


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _node(band: Column) -> Column:
    """A set in one of its bands."""
    return F.xxhash64("text_key", band.cast("int")).alias("node")


def _links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, n: int, threshold: int) -> DataFrame:
    """Verified links, as many as it takes to connect every component of each tile."""
    in_bands = sets.select("text_key", "doc_id", "size", F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    placed = materialize(in_bands.withColumn("node", _node(F.col("band"))).join(clusters, "node"))
    # A cluster that is too large is cut into blocks, and every two blocks meet in a tile.
    blocks = F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("size") / TILE_GRAMS)).alias("blocks")
    block = F.pmod(F.xxhash64("text_key"), "blocks")
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.xxhash64("component", F.least(block, other), F.greatest(block, other)),
    )
    placed = placed.join(placed.groupBy("component").agg(blocks), "component")
    placed = placed.select("doc_id", "text_key", F.explode(tiles).alias("tile"))
    members = (
        docs.select("doc_id", "text")
        .join(placed, "doc_id")
        .select("tile", "text_key", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "text_key")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, keys, grams = None, [], []
        for batch in _in_slices(batches):
            for own, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != tile:
                    yield _compare_tile(keys, grams, threshold)
                    tile, keys, grams = own, [], []
                if keys and keys[-1] == key:
                    continue
                # Rows can share a doc_id and have different texts.
                if _set_key(own_grams := ngram_set(text or "", n)) == key:
                    keys.append(key)
                    grams.append(own_grams)
        yield _compare_tile(keys, grams, threshold)

    return members.mapInArrow(compare, "a long, b long")


def _compare_tile(keys: list[int], grams: list[np.ndarray], threshold: int) -> pa.RecordBatch:
    """Links between members of a tile; pairs that are connected already aren't looked at again."""
    order = sorted(range(len(keys)), key=lambda i: len(grams[i]))
    keys, grams = [keys[i] for i in order], [grams[i] for i in order]
    sizes = np.array([len(g) for g in grams], np.int64)
    bits = np.zeros((len(keys), 64 * BITMAP_WORDS), bool)
    for row, own in zip(bits, grams, strict=True):
        row[(own % np.uint64(len(row))).astype(np.int64)] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64) if len(keys) else np.zeros((0, BITMAP_WORDS), np.uint64)
    component, links = np.arange(len(keys)), []
    for i in range(len(keys) - 1):
        end = np.searchsorted(sizes, 100 * sizes[i] // threshold, "right")  # larger sets can't link
        others = i + 1 + np.flatnonzero(component[i + 1 : end] != component[i])
        if not len(others):
            continue
        only_here = np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(axis=1, dtype=np.int64)
        only_there = np.bitwise_count(bitmaps[others] & ~bitmaps[i]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(sizes[i] - only_here, sizes[others] - only_there)
        for j in others[100 * overlap >= threshold * (sizes[i] + sizes[others] - overlap)]:
            if component[i] == component[j]:
                continue
            shared = len(np.intersect1d(grams[i], grams[j], assume_unique=True))
            if 100 * shared >= threshold * (sizes[i] + sizes[j] - shared):
                component[component == component[j]] = component[i]
                links.append((keys[i], keys[j]))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
