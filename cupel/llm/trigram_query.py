"""Compile a regular expression into a query over the trigrams that any matching text must contain.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the parse tree from
Python's ``re`` module. Unsupported constructs add no constraints, so a query may have false positives
but never false negatives. Trigrams are three UTF-8 bytes with A-Z lowercased, and patterns are parsed
with ``re.ASCII``, so the same query works for case-sensitive and case-insensitive matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax
from typing import Any

# A subpattern is expanded to its exact match set as long as that has at most this many strings.
_MAX_STRINGS = 32
_MAX_CLASS_MEMBERS = 8


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
# The query for a pattern with no required trigrams.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a Boolean trigram query satisfied by every text that contains a match of the pattern."""
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def collect_trigrams(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else {trigram for part in query.parts for trigram in collect_trigrams(part)}
    )


def _combine_queries(operator: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, operator) else [query])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else operator(parts)


def _to_query(known: set[bytes] | Query) -> Query:
    """Convert a subpattern's exact match set to a query. An existing query is returned unchanged."""
    if not isinstance(known, set):
        return known
    minimal_strings = [
        string
        for string in known
        if not any(other in string for other in known - {string})
    ]
    return _combine_queries(
        AnyOf,
        (
            _combine_queries(AllOf, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in minimal_strings
        ),
    )


def _analyze_sequence(items: Iterable[tuple[Any, Any]]) -> set[bytes] | Query:
    constraints: list[set[bytes] | Query] = []
    exact_strings = {b""}
    for result in (_analyze_item(*item) for item in items):
        if not isinstance(result, set):
            constraints += [exact_strings, result]
            exact_strings = {b""}
        elif len(exact_strings) * len(result) > _MAX_STRINGS:
            constraints.append(exact_strings)
            exact_strings = result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        _combine_queries(AllOf, map(_to_query, [*constraints, exact_strings]))
        if constraints
        else exact_strings
    )


def _analyze_item(opcode: Any, argument: Any) -> set[bytes] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)])
        case syntax.IN:
            return _analyze_char_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.SUBPATTERN:
            _, added_flags, _, items = argument
            return MATCH_ALL if added_flags & re.UNICODE else _analyze_sequence(items)
        case syntax.BRANCH:
            branches = [_analyze_sequence(items) for items in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _combine_queries(AnyOf, map(_to_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, items = argument
            if (min_count, max_count) == (0, 1) and isinstance(
                exact_strings := _analyze_sequence(items), set
            ):
                return exact_strings | {b""}
            # Repetitions beyond the third add no new trigrams.
            unrolled = _analyze_sequence(list(items) * min(min_count, 3))
            return unrolled if min_count == max_count <= 3 else _to_query(unrolled)
    return MATCH_ALL


def _analyze_char_class(members: Iterable[tuple[Any, Any]]) -> set[bytes] | Query:
    ranges = []
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode == syntax.RANGE else (argument, argument)
        ranges.append(range(first, last + 1))
    if sum(map(len, ranges)) > _MAX_CLASS_MEMBERS:
        return MATCH_ALL
    return {
        chr(code).encode(errors="surrogatepass").lower()
        for codes in ranges
        for code in codes
    }
