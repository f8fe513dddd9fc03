"""Helpers for building SQL expressions."""

from collections.abc import Iterable


def quote(text: str) -> str:
    """Quote ``text`` as a SQL string literal, protecting it from escape processing and variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a literal typed as ``array<string>``, even when ``values`` is empty."""
    return f"CAST(array({comma_separated(map(quote, values))}) AS array<string>)"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join the expressions with commas."""
    return ", ".join(expressions)


def let(body: str, /, **bindings: str) -> str:
    """Evaluate each binding once and expose it by name to later bindings and ``body``.

    Spark does not eliminate common subexpressions inside lambdas and filters, so an expensive
    expression that is used more than once is bound to a lambda variable instead.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def evaluate_once(*columns: str) -> str:
    """Build a select expression that adds the columns and prevents the optimizer from recomputing them.

    Predicate pushdown inlines a projection's expressions into filters, including inferred ones.
    A generator acts as a pushdown barrier, so expensive columns are emitted by a single-row generator.
    """
    return f"inline(array(struct({comma_separated(columns)})))"
