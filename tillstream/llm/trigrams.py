"""Trigram posting lists, and translation of regular expressions into Boolean trigram queries (after Cox, 2012).

A trigram is three consecutive UTF-8 bytes, with A to Z lowercased, packed into a 24-bit integer. A query has no
false negatives, provided the regular expression is compiled with `re.ASCII`.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import flatten_text_bytes, run_starts

NUM_TRIGRAMS = 1 << 24

# Alternatives are enumerated up to these limits. Beyond them the query is less selective and returns more candidates.
_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 10


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR over `parts`, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset

    @property
    def is_trivial(self) -> bool:
        """Whether the query matches every text, so the index cannot prune any."""
        return self.needs_all and not self.parts

    def trigrams(self) -> set[int]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                part.trigrams() if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )

    def search(self, postings: Mapping[int, np.ndarray]) -> np.ndarray:
        """Return the matching documents, given each trigram's posting list. The query must not be trivial."""
        empty = np.zeros(0, np.int64)
        matches = (
            (
                part.search(postings)
                if isinstance(part, TrigramQuery)
                else postings.get(part, empty)
            )
            for part in self.parts
        )
        return reduce(
            np.intersect1d if self.needs_all else np.union1d, sorted(matches, key=len)
        )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match for `pattern`."""
    return _analyze_sequence(parser.parse(pattern, re.ASCII))[1]


def build_postings(
    texts: pa.Array, trigram_mask: np.ndarray | None = None
) -> dict[int, np.ndarray]:
    """Map each trigram to the sorted indices of the rows containing it. `trigram_mask` selects which to index."""
    data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
    data = data.astype(np.int32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = (
        np.arange(len(trigrams))
        if trigram_mask is None
        else np.flatnonzero(trigram_mask[trigrams])
    )
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + 3 <= offsets[row_indices + 1]

    pairs = np.sort(
        trigrams[positions[in_bounds]].astype(np.int64) << 32 | row_indices[in_bounds]
    )
    pairs = pairs[run_starts(pairs)]
    posting_starts = np.flatnonzero(run_starts(pairs >> 32))
    return dict(
        zip(
            (pairs[posting_starts] >> 32).tolist(),
            np.split(pairs & 0xFFFFFFFF, posting_starts[1:]),
        )
    )


# Analysis of a subexpression: the exact set of strings it can match, if small enough, and a query all matches satisfy.
_RegexInfo = tuple[set[bytes] | None, TrigramQuery]

_MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = frozenset(queries)
    if _MATCH_ALL in queries:
        return _MATCH_ALL
    return TrigramQuery(False, queries) if len(queries) > 1 else _all_of(queries)


def _exact_match_info(strings: set[bytes]) -> _RegexInfo:
    def build_literal_query(string: bytes) -> TrigramQuery:
        return TrigramQuery(
            True,
            frozenset(
                int.from_bytes(string[i : i + 3]) for i in range(len(string) - 2)
            ),
        )

    return strings, _any_of(map(build_literal_query, strings))


def _analyze_sequence(items: Iterable[tuple]) -> _RegexInfo:
    """Concatenate adjacent nodes into exact string sets up to the size limit, and AND the resulting queries."""
    required, exact = [], {b""}
    for opcode, argument in items:
        strings, query = _analyze_node(opcode, argument)
        if strings and len(exact) * len(strings) <= _MAX_EXACT_STRINGS:
            exact = {prefix + suffix for prefix in exact for suffix in strings}
        else:
            required += [_exact_match_info(exact)[1], query]
            exact = strings or {b""}
    return None if required else exact, _all_of(
        [*required, _exact_match_info(exact)[1]]
    )


def _analyze_node(opcode, argument) -> _RegexInfo:
    match opcode:
        case ops.LITERAL:
            return _analyze_char_class([(opcode, argument)])
        case ops.IN:
            return _analyze_char_class(argument)
        case ops.AT | ops.ASSERT | ops.ASSERT_NOT:
            return _exact_match_info({b""})
        case ops.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case ops.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case ops.BRANCH:
            strings, queries = zip(*map(_analyze_sequence, argument[1]))
            return set().union(*strings) if all(strings) else None, _any_of(queries)
        case ops.MAX_REPEAT | ops.MIN_REPEAT | ops.POSSESSIVE_REPEAT:
            return _analyze_repeat(*argument)
    return None, _MATCH_ALL


def _analyze_repeat(
    min_count: int, max_count: int, items: Iterable[tuple]
) -> _RegexInfo:
    if (min_count, max_count) == (0, 1):
        strings, _ = _analyze_sequence(items)
        return strings and strings | {b""}, _MATCH_ALL
    # Repetitions beyond the third add no new trigrams.
    strings, query = _analyze_sequence(list(items) * min(min_count, 3))
    return strings if min_count == max_count <= 3 else None, query


def _analyze_char_class(members: Iterable[tuple]) -> _RegexInfo:
    code_points = []
    for opcode, value in members:
        if opcode not in (ops.LITERAL, ops.RANGE):
            return None, _MATCH_ALL
        code_points += (
            [value] if opcode is ops.LITERAL else range(value[0], value[1] + 1)
        )
    if len(code_points) > _MAX_CHAR_CLASS_SIZE:
        return None, _MATCH_ALL
    return _exact_match_info(
        {
            chr(code_point).encode(errors="surrogatepass").lower()
            for code_point in code_points
        }
    )
