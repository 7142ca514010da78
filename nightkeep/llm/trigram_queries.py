"""Derive the trigrams that a text must contain to match a regular expression.

The result is a Boolean query over lowercase trigrams. It is a necessary condition only, and is
``MATCH_ALL`` if the regex requires no trigrams or cannot be analysed.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Track a subexpression's exact set of matching strings only up to this size.
MAX_STRINGS = 16
MAX_CLASS_SIZE = 5


@dataclass(frozen=True)
class AllOf:
    """An AND query: every term must match."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: at least one term must match."""

    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis result for a subexpression: every string it can match, or a query its matches satisfy.
_MatchInfo = set[str] | Query


def required_trigrams(pattern: str) -> Query:
    """Return a query that every text matching ``pattern`` satisfies once lowercased."""
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, strings = [], {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if (
            isinstance(match_info, set)
            and len(strings) * len(match_info) <= MAX_STRINGS
        ):
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
        elif isinstance(match_info, set):
            conjuncts, strings = [*conjuncts, strings], match_info
        else:
            conjuncts, strings = [*conjuncts, strings, match_info], {""}
    return _all_of(map(_as_query, [*conjuncts, strings])) if conjuncts else strings


def _analyze_node(opcode: object, value: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return {chr(value).lower()} if " " <= chr(value) <= "~" else MATCH_ALL
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in value:
                raise re.error("Spark reads a bracket in a class as a nested class")
            is_small_class = len(value) <= MAX_CLASS_SIZE
            return (
                _analyze_alternation([_analyze_node(*member) for member in value])
                if is_small_class
                else MATCH_ALL
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            body_info = _analyze_sequence(body)
            if max_repeats == 1:
                return (
                    body_info
                    if min_repeats
                    else _analyze_alternation([body_info, {""}])
                )
            return _as_query(body_info) if min_repeats else MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    minimal = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, AllOf) else [q] for q in queries)
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
