"""Document fingerprints: a Merkle tree over sections, paragraphs and blocks of text.

A paragraph is a line, cut into blocks of about 40 characters where the characters
before the cut say so. A section ends with a paragraph whose own hash says so. Hence
an insertion changes one block or section and leaves the borders of the others. A node's hash covers its children's hashes,
so equal roots mean equal texts, and a comparison only goes down where hashes
differ. The fingerprint is a string that holds the whole tree:
``root;section;section...``, a section being ``hash=paragraph+paragraph...`` and a
paragraph ``length.blocks``, each block two digits of length and six of hash.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A cut depends on so many characters before it, a power of two; blocks are no shorter, but for the last of a line.
CUT_CHARS = 8
#: One place in so many is fit for a cut.
CUT_EVERY = 32
MAX_BLOCK_CHARS = 128
BLOCK_DIGITS = 8
#: Characters searched for cuts at once, to bound memory.
CHUNK_CHARS = 1 << 16
#: One paragraph in so many ends a section.
SECTION_PARAGRAPHS = 4


def _cuts(text: str) -> list[int]:
    """Ascending places of a text where the characters just before are fit for a cut."""
    out: list[int] = []
    for at in range(0, len(text), CHUNK_CHARS):
        start = max(0, at - CUT_CHARS + 1)
        h = np.frombuffer(text[start : at + CHUNK_CHARS].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        if len(h) < CUT_CHARS:
            continue
        step = 1
        while step < CUT_CHARS:
            h = h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:]
            h ^= h >> np.uint64(29)
            step *= 2
        out += (np.flatnonzero(h % np.uint64(CUT_EVERY) == 0) + start + CUT_CHARS).tolist()
    return out


def _line_blocks(text: str, start: int, end: int, cuts: list[int]) -> Iterator[str]:
    """Length and hash of each block of the line from ``start`` to ``end``."""
    for cut in [*cuts[bisect_left(cuts, start + CUT_CHARS) : bisect_left(cuts, end)], end]:
        if cut - start < CUT_CHARS and cut < end:
            continue
        while start < cut:
            stop = min(cut, start + MAX_BLOCK_CHARS)
            yield f"{stop - start:02x}{xxhash.xxh3_64_hexdigest(text[start:stop].encode('utf-8', 'replace'))[: BLOCK_DIGITS - 2]}"
            start = stop


def fingerprint(text: str) -> str:
    """The fingerprint of a text. An empty text has a tree of one empty paragraph."""
    sections: list[str] = []
    own: list[str] = []
    cuts, start = _cuts(text), 0
    for line in text.split("\n"):
        end = start + len(line)
        own.append(paragraph := f"{len(line)}.{''.join(_line_blocks(text, start, end, cuts))}")
        start = end + 1
        if xxhash.xxh3_64_intdigest(paragraph) % SECTION_PARAGRAPHS == 0:
            sections.append(_section(own))
            own = []
    if own:
        sections.append(_section(own))
    # The root covers the text's own hash too, because block hashes are short.
    text_hash = xxhash.xxh3_128_hexdigest(text.encode("utf-8", "replace"))
    root = xxhash.xxh3_128_hexdigest(text_hash + "".join(s[:16] for s in sections))
    return ";".join([root, *sections])


def _section(paragraphs: list[str]) -> str:
    body = "+".join(paragraphs)
    return f"{xxhash.xxh3_64_hexdigest(body)}={body}"


def likeness(a: str, b: str) -> float:
    """Share of the two texts, by length, that lies in equal branches: 1 for equal texts, 0 for nothing in common."""
    root_a, *sections_a = a.split(";")
    root_b, *sections_b = b.split(";")
    if root_a == root_b:
        return 1.0
    rest_a, rest_b = _unshared(sections_a, sections_b)
    rest_a, rest_b = _unshared(_children(rest_a), _children(rest_b))
    blocks_a, blocks_b = Counter(_blocks(rest_a)), Counter(_blocks(rest_b))
    differing = sum(size * n for (_, size), n in ((blocks_a - blocks_b) + (blocks_b - blocks_a)).items())
    total = sum(int(p.split(".")[0]) for p in _children(sections_a + sections_b))
    return 1 - differing / total if total else 0.0


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``b`` that ``a`` does not have."""
    have = Counter(_children(a.split(";")[1:]))
    out = []
    for i, paragraph in enumerate(_children(b.split(";")[1:])):
        if have[paragraph]:
            have[paragraph] -= 1
        else:
            out.append(i)
    return out


def _unshared(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """What is left of both lists after equal members have been paired off."""
    in_a, in_b = Counter(a), Counter(b)
    return list((in_a - in_b).elements()), list((in_b - in_a).elements())


def _children(sections: list[str]) -> list[str]:
    return [p for s in sections for p in s.partition("=")[2].split("+")]


def _blocks(paragraphs: list[str]) -> list[tuple[str, int]]:
    """Hash and length of every block."""
    out = []
    for paragraph in paragraphs:
        blocks = paragraph.partition(".")[2]
        for i in range(0, len(blocks), BLOCK_DIGITS):
            out.append((blocks[i : i + BLOCK_DIGITS], int(blocks[i : i + 2], 16)))
    return out


def fingerprint_of(text: Column) -> Column:
    """Fingerprint of a string column; null counts as an empty text."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "") for t in texts], pa.string())

    return fingerprints(text)


def likeness_of(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null where one of them is."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((x.as_py(), y.as_py()) for x, y in zip(left, right, strict=True))
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in pairs], pa.float64())

    return compare(a, b)
