"""Column-level building blocks: tokens, n-grams, names and line clean-up."""

from gramweave.functions.text import (
    HEX_BYTE_PATTERN,
    SPACE_CLASS,
    TOKEN_PATTERN,
    document_id,
    gram_array,
    hex_byte,
    strip_space,
    tokens,
)

__all__ = [
    "HEX_BYTE_PATTERN",
    "SPACE_CLASS",
    "TOKEN_PATTERN",
    "document_id",
    "gram_array",
    "hex_byte",
    "strip_space",
    "tokens",
]
