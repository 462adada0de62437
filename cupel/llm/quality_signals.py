"""Quality signals that distinguish prose from menus, noise and repetition, computed in a single projection."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    let,
    empty_if_null,
    split_on_whitespace,
    window_hash,
    window_starts,
    window_text,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

_START_BITS = 31


def with_signals(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts over each full text (all 0 for null text).

    Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: words, and the code points they contain.
    - ``n_symbols``, ``n_capitals`` and ``n_digits``: characters in ``SYMBOLS``, A-Z and 0-9.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_stutters``: words that repeat the previous word.
    - ``n_repeat_words``: words covered by any occurrence of a repeated 5-gram.
    """
    text = empty_if_null("text")

    def compute_signals(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        special_chars = parsed["marks"]
        consecutive_repeats = F.filter(
            words, lambda word, position: word == F.get(words, position + 1)
        )
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(special_chars, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(special_chars, F.lit("[A-Z]")),
            "n_digits": F.regexp_count(special_chars, F.lit("[0-9]")),
            "n_stutters": F.size(consecutive_repeats),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    parsed = F.struct(
        split_on_whitespace(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
        ).alias("lines"),
        F.regexp_replace(text, f"[^{SYMBOLS}{ascii_uppercase}{digits}]+", "").alias(
            "marks"
        ),
    )
    # Use a generator so the optimizer does not duplicate the whole expression in each downstream use of a count.
    return docs.select(
        *passthrough_cols, F.inline(F.transform(F.array(parsed), compute_signals))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Only windows with a duplicate hash need their text compared."""

    def pack_key(hash_value: Column, start: Column) -> Column:
        return F.shiftleft(hash_value, _START_BITS).bitwiseOR(start)

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            window_text(words, start, REPEAT_WORDS).alias("text"), start.alias("start")
        )

    def count_covered_words(repeats: Column) -> Column:
        increments = F.transform(
            repeats,
            lambda start, index: F.least(
                start - F.get(repeats, index - 1), F.lit(REPEAT_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _filter_duplicates_by_key(
            F.transform(hashes, pack_key), lambda key: F.shiftright(key, _START_BITS)
        )
        repeats = _filter_duplicates_by_key(
            F.transform(candidates, extract_window), lambda window: window["text"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(repeats["start"]), count_covered_words)
        )

    starts = window_starts(words, REPEAT_WORDS)
    return let(
        F.transform(starts, lambda start: window_hash(words, start, REPEAT_WORDS)),
        count_from_hashes,
    )


def _filter_duplicates_by_key(
    values: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once. ``key_func`` must return their leading sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            return key_func(value).isin(
                *(key_func(F.get(sorted_values, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return let(F.sort_array(values), keep_duplicates)
