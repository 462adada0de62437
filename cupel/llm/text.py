"""Column expressions for splitting text into words and sliding word windows."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# ASCII alphanumerics and all non-ASCII characters. Java matches named classes faster than lists of ranges.
PLAIN_CHARACTERS = r"\p{Alnum}\P{ASCII}"
PLAIN_WORD_PATTERN = f"[{PLAIN_CHARACTERS}]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace without normalizing it. Null gives an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def plain_words(text: Column) -> Column:
    """Extract words for text matching, lowercasing A-Z and dropping ASCII punctuation. Null gives an empty array."""
    return F.regexp_extract_all(
        lower_ascii(empty_if_null(text)), F.lit(PLAIN_WORD_PATTERN), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def window_starts(words: Column, length: int) -> Column:
    """Return the zero-based start index of every window of ``length`` consecutive words."""
    last_start = F.size(words) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def window_text(words: Column, start: Column, length: Column | int) -> Column:
    """Join up to ``length`` words with spaces, beginning at index ``start``."""
    return F.concat_ws(" ", F.slice(words, start + 1, length))


def window_hash(words: Column, start: Column, length: int) -> Column:
    """Compute a 64-bit hash of ``length`` words beginning at index ``start``, without copying them."""
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(length)))
