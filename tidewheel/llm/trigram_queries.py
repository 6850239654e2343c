"""Compile a regular expression into a query for the trigrams that any match must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false
positives but never false negatives. Trigrams are three bytes of UTF-8 with A-Z lower-cased, so they
support both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser
from typing import Any

# Maximum size of an exact set, which enumerates all the strings that a subpattern matches.
MAX_EXACT_STRINGS = 12

ExactSet = frozenset[bytes]
_EMPTY_STRING_SET: ExactSet = frozenset([b""])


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
    """Build the trigram query for a Python regular expression compiled with ``re.ASCII``."""
    return _analyse_sequence(_parser.parse(pattern, re.ASCII))[1]


def iter_trigrams(query: Query) -> Iterator[bytes]:
    """Yield every trigram in a query."""
    if isinstance(query, bytes):
        yield query
    else:
        for part in query.parts:
            yield from iter_trigrams(part)


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[ExactSet | None, Query]:
    """Return the sequence's exact set, if small enough, and a query that every match satisfies."""
    required, prefixes = [], _EMPTY_STRING_SET
    for node in nodes:
        exact_set, query = _analyse(*node)
        if exact_set is None:
            required, prefixes = [
                *required,
                _exact_set_to_query(prefixes),
                query,
            ], _EMPTY_STRING_SET
        elif len(prefixes) * len(exact_set) > MAX_EXACT_STRINGS:
            required, prefixes = [*required, _exact_set_to_query(prefixes)], exact_set
        else:
            prefixes = frozenset(
                prefix + suffix for prefix in prefixes for suffix in exact_set
            )
    return None if required else prefixes, _all_of(
        [*required, _exact_set_to_query(prefixes)]
    )


def _analyse(opcode: object, value: Any) -> tuple[ExactSet | None, Query]:
    """Return a node's exact set, or None if it cannot be enumerated, and a fallback query."""
    if opcode is op.LITERAL:
        return _expand_character_class([(opcode, value)]), MATCH_ALL
    if opcode is op.IN:
        return _expand_character_class(value), MATCH_ALL
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return _EMPTY_STRING_SET, MATCH_ALL
    if opcode is op.SUBPATTERN:
        _, added_flags, _, body = value
        # With Unicode case folding, a letter may match characters the index treats as distinct.
        return (
            (None, MATCH_ALL) if added_flags & re.UNICODE else _analyse_sequence(body)
        )
    if opcode is op.BRANCH:
        exact_sets, queries = zip(*map(_analyse_sequence, value[1]))
        return (
            None
            if None in exact_sets
            else _exact_set_if_small(frozenset().union(*exact_sets))
        ), _any_of(queries)
    if opcode in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        min_count, max_count, body = value
        # Repetitions beyond the third add no new trigrams.
        exact_set, query = _analyse_sequence(list(body) * min(max(min_count, 1), 3))
        if min_count:
            return exact_set if min_count == max_count <= 3 else None, query
        return (
            _exact_set_if_small(exact_set | _EMPTY_STRING_SET)
            if exact_set and max_count == 1
            else None
        ), MATCH_ALL
    return None, MATCH_ALL


def _expand_character_class(members: list[tuple]) -> ExactSet | None:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode is op.LITERAL:
            code_points.append(value)
        elif opcode is op.RANGE and value[1] - value[0] < MAX_EXACT_STRINGS:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return None
    return _exact_set_if_small(
        frozenset(
            chr(code_point).encode(errors="surrogatepass").lower()
            for code_point in code_points
        )
    )


def _exact_set_if_small(exact_set: ExactSet) -> ExactSet | None:
    return exact_set if len(exact_set) <= MAX_EXACT_STRINGS else None


def _exact_set_to_query(exact_set: ExactSet) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in exact_set
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return _combine(AllOf, queries)


def _any_of(queries: Iterable[Query]) -> Query:
    queries = list(queries)
    return MATCH_ALL if MATCH_ALL in queries else _combine(AnyOf, queries)


def _combine(query_type: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, query_type) else [q] for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)
