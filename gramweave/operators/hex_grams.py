"""Byte n-grams of hex dumps, counted as numbers.

Does what ``with_grams`` does with the token filter ``hex_byte``, but gives counts. A
dump has a token for every three characters, so making a string and a row of each takes
most of a job's time. Here a token is a number below 484, and the grams of many texts are
counted at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate, hex_byte

DIGITS = np.frombuffer(b"0123456789ABCDEFabcdef", np.uint8)
TOKENS = len(DIGITS) ** 2
#: The numbers of longer grams don't fit into 64 bits.
MAX_N = 7
SPACE = len(DIGITS)
#: For every byte, its place among the digits, or whether it is white space.
KINDS = np.full(256, SPACE + 1, np.uint8)
KINDS[DIGITS] = np.arange(len(DIGITS))
KINDS[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = SPACE
#: The white space of ``functions.text.SPACE_CLASS`` beyond ASCII.
WIDE_SPACES = [0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WIDE_SPACE = re.compile(f"[{''.join(map(chr, WIDE_SPACES))}]")


def countable(n: int | Sequence[int], token_filter: TokenPredicate | None) -> bool:
    """Whether ``count_hex_grams`` can count the grams of this size and token filter."""
    return token_filter is hex_byte and isinstance(n, int) and n <= MAX_N


def gram_numbers(text: bytes, n: int) -> np.ndarray:
    """The n-grams of a text's two-digit tokens in order, each as a number."""
    if not text.isascii():
        text = WIDE_SPACE.sub(" ", text.decode(errors="replace")).encode()
    kinds = KINDS[np.frombuffer(b" %b " % text, np.uint8)]
    digit, space = kinds < SPACE, kinds == SPACE
    at = np.flatnonzero(space[:-3] & digit[1:-2] & digit[2:-1] & space[3:]) + 1
    own = kinds[at].astype(np.int64) * len(DIGITS) + kinds[at + 1]
    size = max(len(own) - n + 1, 0)
    grams = own[:size]
    for i in range(1, n):
        grams = grams * TOKENS + own[i : i + size]
    return grams


def gram_strings(numbers: np.ndarray, n: int) -> pa.StringArray:
    """The grams that these numbers stand for, their tokens joined by one space."""
    width = 3 * n - 1
    out = np.full((len(numbers), width), ord(" "), np.uint8)
    for i in reversed(range(n)):
        numbers, token = np.divmod(numbers, TOKENS)
        out[:, 3 * i], out[:, 3 * i + 1] = DIGITS[token // len(DIGITS)], DIGITS[token % len(DIGITS)]
    ends = np.arange(len(out) + 1, dtype=np.int32) * np.int32(width)
    return pa.StringArray.from_buffers(len(out), pa.py_buffer(ends), pa.py_buffer(out))


def _count(numbers: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    if TOKENS**n > 8 * len(numbers):
        return np.unique(numbers, return_counts=True)
    counts = np.bincount(numbers)
    found = np.flatnonzero(counts)
    return found, counts[found]


def count_hex_grams(docs: DataFrame, n: int, text_col: str = "text", out: str = "tf", together: bool = False) -> DataFrame:
    """The other columns of ``docs``, ``m``, ``gram`` and its count ``out``, for every distinct gram of a text.

    ``m`` is the text's number of grams. With ``together``, texts whose other columns are equal
    are counted together where they meet in a task; a gram can still have several rows.
    """
    others = [c for c in docs.columns if c != text_col]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in others), strict=True) if together else range(len(batch))
            groups: dict = {}
            for i, (key, text) in enumerate(zip(rows, batch[text_col], strict=True)):
                groups.setdefault(key, (i, []))[1].append(gram_numbers(text.as_py() or b"", n))
            first = pa.array([i for i, _ in groups.values()], pa.int64())
            counted = [_count(np.concatenate(own), n) for _, own in groups.values()]
            found, counts = (np.concatenate([c[k] for c in counted] or [np.zeros(0, np.int64)]) for k in (0, 1))
            ends = pa.array(np.cumsum([0, *(len(c[0]) for c in counted)]), pa.int32())
            grams = pa.StructArray.from_arrays([gram_strings(found, n), pa.array(counts, pa.int64())], ["gram", out])
            sizes = pa.array([int(c[1].sum()) for c in counted], pa.int64())
            columns = [*(batch[c].take(first) for c in others), sizes, pa.ListArray.from_arrays(ends, grams)]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "m", "grams"])

    texts = docs.select(*others, F.col(text_col).cast("binary").alias(text_col))
    kinds = "".join(f"`{name}` {kind}, " for name, kind in texts.dtypes if name != text_col)
    found = texts.mapInArrow(count, f"{kinds}m long, grams array<struct<gram: string, {out}: long>>")
    return found.select(*others, "m", F.inline("grams"))
