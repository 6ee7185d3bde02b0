"""Convert a regular expression to a Boolean trigram query that every matching text must satisfy (Cox, 2012).

Trigrams are lower-case ASCII. A query may produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum size of a set of alternative strings tracked during analysis.
MAX_ALTERNATIVES = 12

# Syntax that Python's parser accepts but interprets differently from the JVM: nested and intersected classes, \v, octal
# escapes, and the flags for Unicode case and for comments.
INCOMPATIBLE_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\\\]])*\[|&&|\\[v0-9]|\(\?[a-zA-Z-]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `parts` if `every` is true, otherwise an OR. Each part is a trigram or a subquery."""

    every: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.every else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _query_for_literals(literals: set[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in literals
    )


def _expand_char_class(members: list) -> set[str] | None:
    """Return the lower-cased characters of a class, or None unless they are all ASCII and within `MAX_ALTERNATIVES`."""
    chars = set()
    for operator, operand in members:
        if operator not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = operand if operator is syntax.RANGE else (operand, operand)
        if high > 127:
            return None
        chars.update(chr(code_point).lower() for code_point in range(low, high + 1))
    return chars if len(chars) <= MAX_ALTERNATIVES else None


def _unroll_items(items: Iterable) -> Iterable:
    """Flatten groups, and unroll the first and last required iterations of a repeat with a wildcard between them."""
    for operator, operand in items:
        if operator is syntax.SUBPATTERN:
            yield from _unroll_items(operand[-1])
        elif operator is syntax.ATOMIC_GROUP:
            yield from _unroll_items(operand)
        elif operator in (
            syntax.MAX_REPEAT,
            syntax.MIN_REPEAT,
            syntax.POSSESSIVE_REPEAT,
        ):
            min_count, max_count, body = operand
            required = list(_unroll_items(body)) * min(min_count, 3)
            if (min_count, max_count) == (0, 1):
                yield syntax.BRANCH, (None, [body, []])
            else:
                yield from (
                    required
                    if min_count == max_count <= 3
                    else [*required, (syntax.ANY, None), *required]
                )
        else:
            yield operator, operand


def _analyse_item(
    operator: object, operand: object
) -> tuple[set[str] | None, TrigramQuery]:
    if operator in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if operator in (syntax.LITERAL, syntax.IN):
        return (
            _expand_char_class(
                operand if operator is syntax.IN else [(operator, operand)]
            ),
            MATCH_ALL,
        )
    if operator is syntax.BRANCH:
        literal_sets, queries = zip(*map(_analyse_sequence, operand[1]), strict=True)
        if (
            None not in literal_sets
            and len(union := set().union(*literal_sets)) <= MAX_ALTERNATIVES
        ):
            return union, MATCH_ALL
        return None, _any_of(queries)
    return None, MATCH_ALL


def _analyse_sequence(items: Iterable) -> tuple[set[str] | None, TrigramQuery]:
    """Return the strings a sequence matches (None if they can't be enumerated within the limit) and its query."""
    required, current_literals = [], {""}
    for item in _unroll_items(items):
        item_literals, query = _analyse_item(*item)
        if (
            item_literals is None
            or len(current_literals) * len(item_literals) > MAX_ALTERNATIVES
        ):
            required += [_query_for_literals(current_literals), query]
            current_literals = item_literals or {""}
        else:
            current_literals = {
                prefix + suffix
                for prefix in current_literals
                for suffix in item_literals
            }
    return None if required else current_literals, _all_of(
        [*required, _query_for_literals(current_literals)]
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a JVM regex. Return `MATCH_ALL` if no trigram is required or the syntax is unsupported."""
    if INCOMPATIBLE_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return _analyse_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL
