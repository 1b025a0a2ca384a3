"""Hex grams counted as numbers, against the grams made as strings."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gramweave.functions.text import hex_byte
from gramweave.operators import classifier as nb
from gramweave.operators.grams import with_grams
from gramweave.operators.hex_grams import WIDE_SPACES, count_hex_grams

# Made up for the test: every kind of white space, tokens that are no hex bytes, and texts that are too short.
SPACED = "".join(f"{i % 256:02x}{chr(c)}" for i, c in enumerate([*range(9, 14), *range(28, 33), *WIDE_SPACES, 0x200B, 0x61]))
TEXTS = ["00401000 FF ff ?? 0A\r\n00401010 FF ff ?? 0A fF", SPACED, "éé aa bb cé cc", "", None, "a", "ab", "abc ab", " 1g 00 00 00 ", "00 " * 3000]


@pytest.mark.parametrize("n", [1, 2, 3, 7])
def test_hex_grams_are_those_of_filtered_tokens(spark, n):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    want = {r.doc_id: r.grams for r in with_grams(docs, n, token_filter=hex_byte).collect()}
    rows = count_hex_grams(docs, n).collect()
    assert Counter({(r.doc_id, r.gram): r.tf for r in rows}) == Counter((i, g) for i, grams in want.items() for g in grams)
    assert all(r.m == len(want[r.doc_id]) for r in rows)


def test_hex_model_counts_like_a_model_of_strings(spark):
    def same(token):
        return hex_byte(token)

    # Ids repeat on purpose.
    docs = spark.createDataFrame([(i % 7, "xy"[i % 2], t) for i, t in enumerate(TEXTS)], "doc_id long, label string, text string")
    models = [nb.fit(docs, n=2, token_filter=f) for f in (hex_byte, same)]
    a, b = (sorted(map(tuple, m.grams.select("label", "gram", "tf", "df").collect())) for m in models)
    assert a == b
    a, b = (sorted(map(tuple, nb.predict(m, docs).collect())) for m in models)
    assert a == b


def test_hex_text_without_a_label_is_named(spark):
    docs = spark.createDataFrame([("lost", None, "00 01 02"), ("known", "x", "00 01")], "doc_id string, label string, text string")
    with pytest.raises(Exception, match="training document without a label: lost"):
        nb.fit(docs, n=2, token_filter=hex_byte)
    short = docs.withColumn("text", F.when(F.col("label").isNotNull(), F.col("text")))
    assert nb.fit(short, n=2, token_filter=hex_byte).grams.count() == 1
