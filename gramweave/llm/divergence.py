"""Finds texts whose characters and common words are spread unlike those of their language.

Each text is described once, by plain counts and by two histograms: of character classes
and of common words. The histograms of a language's documents give its references. A text
is rejected if the Jensen-Shannon distance of either histogram to its reference is larger
than chance allows for a text of its length.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramweave.session import materialize

#: Frequent short words of English, German, French and Spanish.
COMMON_WORDS = sorted(set((
    "the of and to in a is that for it was on with as are this be at from or "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par pas sur au plus "
    "de la que el en y a los se del las un por con no una su para es al"
).split()))
SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Classes of characters: white space, lower case, upper case, digits, punctuation, other ASCII, not ASCII.
CLASS_BYTES = [
    SPACE,
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"!?()-",
]
OTHER_ASCII, NOT_ASCII, CONTINUED = 5, 6, 7
CLASSES = 7
#: Texts with fewer words than this fail the plain rules; so do texts that mostly repeat themselves.
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Allowed distance of long texts, and what is added to it, divided by the square root of the number of words.
CLASS_LIMIT, CLASS_SPREAD = 0.12, 0.6
WORD_LIMIT, WORD_SPREAD = 0.05, 2.8

_numbers = {word.encode(): i for i, word in enumerate(COMMON_WORDS)}
_classes = np.full(256, OTHER_ASCII)
_classes[0x80:0xC0], _classes[0xC0:] = CONTINUED, NOT_ASCII
for _i, _own in enumerate(CLASS_BYTES):
    _classes[list(_own)] = _i
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Number of words that lie in a run of ``window`` words that occurs at least twice, the first time included."""
    if len(words) <= window:
        return 0
    index: dict[bytes, int] = {}
    runs = ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    for k in range(1, window):
        # Runs are numbered anew for each word that is added, so that the numbers stay small.
        runs = np.unique(runs[:-1] * len(index) + ids[k:], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[again + k] = True
    return int(covered.sum())


def describe(text: str) -> tuple[list[int], np.ndarray]:
    """Plain counts of a text, and the shares of its character classes and of its common words.

    The counts are: words, characters in words, symbols, lines equal to an earlier line,
    and words in repeated runs of three. Words are divided by ASCII white space.
    """
    data = text.encode("utf-8", "replace")
    per_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    classes = np.bincount(_classes, per_byte, CONTINUED + 1)[:CLASSES]
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    common = np.zeros(len(COMMON_WORDS) + 1)
    for i, n in Counter(map(_numbers.get, data.translate(_WORD_BYTES).split())).items():
        common[-1 if i is None else i] = n
    counts = [
        len(words),
        int(classes[1:].sum()),
        int(per_byte[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
    ]
    return counts, np.concatenate([classes / max(1, classes.sum()), common / max(1, common.sum())])


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        counts, shares = [], []
        for text in texts:
            own, spread = describe(text.as_py() or "")
            counts.append(own)
            shares.append(spread.astype(np.float32))
        values = np.array(counts, np.int64).reshape(-1, len(COUNTS))
        size = CLASSES + len(COMMON_WORDS) + 1
        flat = np.concatenate([*shares, np.empty(0, np.float32)])
        lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * size, flat)
        yield pa.StructArray.from_arrays([*(pa.array(c) for c in values.T), lists], names=[*COUNTS, "shares"])


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""

    def gain(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    each = F.zip_with(p, q, lambda x, y: gain(x.cast("double"), y.cast("double")) + gain(y.cast("double"), x.cast("double")))
    return F.sqrt(F.greatest(F.aggregate(each, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _with_distances(described: DataFrame, sample: DataFrame) -> DataFrame:
    """Adds the distances to the mean shares of ``sample`` in each language."""
    size = CLASSES + len(COMMON_WORDS) + 1
    mean = F.array(*[F.avg(F.get("shares", F.lit(i))) for i in range(size)])
    # Once written, the small table has a known size, so Spark sends it to all tasks and moves no texts' rows.
    references = materialize(sample.groupBy("language").agg(mean.alias("reference")))
    joined = described.join(references, "language", "left")
    parts = {"class_distance": (1, CLASSES), "word_distance": (CLASSES + 1, size - CLASSES)}
    for name, (start, length) in parts.items():
        joined = joined.withColumn(name, distance(F.slice("shares", start, length), F.slice("reference", start, length)))
    return joined.drop("reference")


def rate_distributions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Counts of every text and whether its characters and words are spread as in its language.

    Returns ``id_col``, the counts of ``describe``, ``base_failed`` (too few words, or mostly repeated
    ones), ``class_distance``, ``word_distance`` and ``kept``. Texts that fail the plain rules are too short
    or too uniform to compare and are not kept. Null texts count as empty. Rows without a
    language are compared with each other. Join by ``id_col`` to get at the other columns.

    References come from the texts that pass the plain rules: first from all of a language's, then
    from the half whose characters are nearest to these. They are so taken from ordinary
    texts if these are more than half. A single text of a language is its own reference.
    """
    describe_all = F.arrow_udf(_describe, ", ".join(f"{name} long" for name in COUNTS) + ", shares array<float>")
    described = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(language_col).cast("string"), F.lit("")).alias("language"),
            describe_all(F.col(text_col)).alias("d"),
        ).select("id", "language", "d.*")
    )
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * n)
    described = described.withColumn("base_failed", failed)
    first = _with_distances(described, described.where(~failed)).where(~failed)
    middle = materialize(first.groupBy("language").agg(F.percentile_approx("class_distance", F.lit(0.5)).alias("middle")))
    near = first.join(middle, "language").where(F.col("class_distance") <= F.col("middle"))
    rated = _with_distances(described, near)
    usual = (F.col("class_distance") <= CLASS_LIMIT + CLASS_SPREAD / F.sqrt(n)) & (
        F.col("word_distance") <= WORD_LIMIT + WORD_SPREAD / F.sqrt(n)
    )
    return rated.select(
        F.col("id").alias(id_col),
        *COUNTS,
        "base_failed",
        "class_distance",
        "word_distance",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )
