"""Finds benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramweave.session import materialize

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def word_shingles(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct 64-bit hashes of ``n`` consecutive words; words are letters and digits in lower case.

    Fewer words, if any, are one shingle as a whole.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(own: Column) -> Column:
        ends = F.when(F.size(own) >= n, F.sequence(F.lit(n - 1), F.size(own) - 1)).otherwise(F.array().cast("array<int>"))
        whole = F.when((F.size(own) > 0) & (F.size(own) < n), F.array(F.xxhash64(F.array_join(own, " "))))
        return F.coalesce(whole, F.transform(ends, lambda i: F.xxhash64(*(own[i - k] for k in range(n)))))

    # A one-element transform names the words, so that they are made once for each text.
    return F.array_distinct(F.flatten(F.transform(F.array(words), hashes)))


def find_benchmark_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item found in a document.

    An item is found where a document has at least that share of the item's distinct
    five-word shingles. Items are looked up by a MinHash sketch: the smallest hashes
    of an item, one more than may be missing, so the sketch is longer for larger
    items and a document that contains the item has one of them at least. Candidates
    are then verified with all shingles. An item under five words, which
    may turn up anywhere by chance, is found only where it is the whole document. Texts
    that are null or without a word match nothing; rows with an equal id count as one document or item.
    """
    items = items.select("item_id", F.sort_array(word_shingles(F.col("text"))).alias("grams"))
    items = materialize(items.where(F.size("grams") > 0).groupBy("item_id").agg(F.max("grams").alias("grams")))
    missing = F.size("grams") - F.ceil(F.size("grams") * F.lit(containment) - 1e-9).cast("int")
    sketches = materialize(items.select("item_id", F.explode(F.slice("grams", 1, missing + 1)).alias("gram")))
    texts = docs.where("doc_id is not null").select("doc_id", word_shingles(F.col("text")).alias("shingles"))
    candidates = materialize(
        texts.select("doc_id", F.explode("shingles").alias("gram")).join(sketches, "gram").select("doc_id", "item_id").distinct()
    )
    suspects = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id")
    shingles = suspects.select("doc_id", word_shingles(F.col("text")).alias("shingles"))
    share = F.size(F.array_intersect("shingles", "grams")) / F.size("grams")
    return (
        candidates.join(items, "item_id")
        .join(shingles, "doc_id")
        .groupBy("doc_id", "item_id")
        .agg(F.max(share).alias("containment"))
        .where(F.col("containment") >= containment - 1e-9)
    )
