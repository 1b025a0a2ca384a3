"""Drops lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gramweave.session import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SPACES = " \t\n\x0b\f\r"
#: Parts that the documents of one hash are dealt to, so that no line is a hot key.
SALTS = 32
LINE_BREAK = "\n"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), LINE_BREAK)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(SPACES)), upper, upper.lower())


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """A bitmap of dropped lines for every document that loses any.

    Columns: ``doc_id``, ``text_hash`` and ``dropped``, the 64-line words that have a
    bit set, as (word, bits). A line of ``min_chars`` characters or more that is
    found in ``min_documents`` documents or more stays in the one with the largest
    ``doc_id`` only. Rows with an equal ``doc_id`` count as one document; rows
    without one lose nothing.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))))
    key = line_key(F.col("col"))
    lines = materialize(
        lines.where((F.length("col") >= min_chars) & (F.length(key) >= min_chars)).select(
            "doc_id", "text_hash", "pos", F.xxhash64(key).alias("h"), F.hash(key, F.lit(1)).alias("g")
        )
    )
    # Hashes in ranges, each range in order of document and position: a line counts
    # where its document differs from that of the line before.
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    ordered = Window.partitionBy("h", "g", "salt").orderBy(F.desc("doc_id"), "pos")
    first = ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(ordered)) & F.col("doc_id").isNotNull()
    frequent = (
        salted.repartitionByRange("h", "g", "salt")
        .select("h", "g", "doc_id", first.alias("first"))
        .groupBy("h", "g")
        .agg(F.count_if("first").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)
    return (
        lines.join(frequent, ["h", "g"])
        .where("doc_id != keeper")
        .groupBy("doc_id", "text_hash", F.floor(F.col("pos") / 64).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("word", "bits")).alias("dropped"))
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All rows of ``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts before dropping. A null or empty text is one empty line; a
    null text stays null. Columns with these names are replaced.
    """
    bitmaps = dropped_lines(docs, min_chars, min_documents).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped")
    )
    found = (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    words = F.map_from_entries("_dropped")

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(words[F.floor(i / 64).cast("int")], F.lit(0).cast("long"))
        return F.getbit(bits, i % 64) == 0

    kept = F.array_join(F.filter(_lines(F.col("text")), stays), LINE_BREAK)
    return (
        docs.join(bitmaps, found, "left")
        .withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
        .withColumn(
            "n_dropped",
            F.coalesce(F.aggregate("_dropped", F.lit(0), lambda n, w: n + F.bit_count(w["bits"])), F.lit(0)).cast("long"),
        )
        .withColumn("kept_text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
        .drop("_id", "_hash", "_dropped")
    )
