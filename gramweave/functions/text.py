"""Text expressions that stay inside the JVM (whole-stage codegen friendly).

Every function here takes and returns a ``Column``; none of them runs Python
per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: the Unicode White_Space property plus
# U+001C..U+001F (the information separators) and U+180E (Mongolian vowel
# separator), the set that Python's str.split() breaks on. U+200B (zero width
# space) is not white space.
SPACE_CLASS = r"\p{IsWhite_Space}\x1C-\x1F\x{180E}"

# A token is a maximal run of characters outside SPACE_CLASS.
TOKEN_PATTERN = rf"[^{SPACE_CLASS}]+"

# Leading or trailing white space, for stripping lines and names.
EDGE_SPACE_PATTERN = rf"^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$"

# One byte of a hex dump: exactly two hex digits, either case.
HEX_BYTE_PATTERN = r"^[0-9A-Fa-f]{2}$"

TokenPredicate = Callable[[Column], Column]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def tokens(text: Column | str) -> Column:
    """Ordered tokens of ``text``; null text gives an empty array."""
    found = F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def hex_byte(token: Column) -> Column:
    """Token predicate: the token is exactly two hex digits (``HEX_BYTE_PATTERN``).

    Checked as two characters that ``unhex`` accepts, which only ASCII hex
    digits pass; this avoids running a regular expression on every token of
    every dump.
    """
    return (F.length(token) == 2) & F.unhex(token).isNotNull()


def keep_tokens(token_array: Column, predicate: TokenPredicate | None) -> Column:
    """Apply a token predicate before any window is formed."""
    if predicate is None:
        return token_array
    return F.filter(token_array, predicate)


def gram_array(token_array: Column | str, n: int) -> Column:
    """All n-grams of a token array, in order, each joined by one space.

    The window slides one token at a time with no padding, so ``k`` tokens
    give ``max(k - n + 1, 0)`` grams. It is built from ``n`` shifted slices,
    each joined to the grams so far, which stays a single array expression per row.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    t = _col(token_array)
    if n == 1:
        return t
    count = F.greatest(F.size(t) - F.lit(n - 1), F.lit(0))
    grams = F.slice(t, 1, count)
    for i in range(1, n):
        grams = F.zip_with(grams, F.slice(t, i + 1, count), lambda a, b: F.concat(a, F.lit(" "), b))
    return grams


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def strip_extension(name: Column | str) -> Column:
    """Drop the last '.' and all after it: 'a.b.c' -> 'a.b', 'a.' -> 'a', '.rc' -> ''."""
    return F.regexp_replace(_col(name), r"\.[^.]*$", "")


def document_id(path: Column | str) -> Column:
    """Document key of a file path: base name, stripped, without its last extension."""
    return strip_extension(strip_space(base_name(path)))
