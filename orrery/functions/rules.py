"""Column expressions that validate table constraints and map scores to review statuses."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, concat_ws, expr, isnan, lit, when

from orrery.model import IN_ANALYSIS, NO_INTEREST, OF_INTEREST, RATINGS, Field, Table

# Reason codes for rejected rows.
MALFORMED = "MALFORMED"
NULL_VALUE = "NULL_VALUE"
NOT_FINITE = "NOT_FINITE"
TOO_LONG = "TOO_LONG"
NOT_ALLOWED = "NOT_ALLOWED"
NOT_POSITIVE = "NOT_POSITIVE"
OUT_OF_RANGE = "OUT_OF_RANGE"
NO_PARENT = "NO_PARENT"
DUPLICATE_KEY = "DUPLICATE_KEY"
UNKNOWN_TYPE = "UNKNOWN_TYPE"

# (label, condition) pairs.
Cases = Iterable[tuple[str, Column]]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def first_match(cases: Cases) -> Column:
    """Return the label of the first matching case, or null if none matches."""
    (label, condition), *rest = cases
    return reduce(
        lambda acc, case: acc.when(case[1], case[0]), rest, when(condition, label)
    )


def all_matches(cases: Cases) -> Column:
    """Return the comma-separated labels of all matching cases, or an empty string if none matches."""
    return concat_ws(", ", *(when(condition, label) for label, condition in cases))


def check_violation_conditions(table: Table) -> list[tuple[str, Column]]:
    """Return the name and violation condition of each check constraint. Nulls are not violations."""
    return [(name, ~expr(predicate)) for name, predicate in table.checks.items()]


def violates_any_check(table: Table) -> Column:
    return any_of(condition for _, condition in check_violation_conditions(table))


def field_violation_conditions(fields: Iterable[Field]) -> list[tuple[str, Column]]:
    """Return (reason, condition) pairs for field constraint violations, most basic first."""
    violations = {NULL_VALUE: [], NOT_FINITE: [], TOO_LONG: [], NOT_ALLOWED: []}
    for field in fields:
        value = col(field.name)
        if field.required:
            violations[NULL_VALUE].append(value.isNull())
        if field.type == "double":
            violations[NOT_FINITE].append(isnan(value) | (F.abs(value) == float("inf")))
        if field.max_length is not None:
            violations[TOO_LONG].append(char_length(value) > field.max_length)
        if field.allowed:
            violations[NOT_ALLOWED].append(~value.isin(*field.allowed))
    return [
        (reason, any_of(conditions))
        for reason, conditions in violations.items()
        if conditions
    ]


def has_valid_score() -> Column:
    return ~violates_any_check(RATINGS)


def rating_status(score: Column) -> Column:
    """Map a score of 1 to 5 to the run's review status."""
    return (
        when(score >= 4, OF_INTEREST)
        .when(score >= 2, IN_ANALYSIS)
        .otherwise(NO_INTEREST)
    )


def two_way_rating_status(score: Column) -> Column:
    """Map scores of 4 or more to ``OF_INTEREST``, and lower or null scores to ``IN_ANALYSIS``."""
    return when(score >= 4, OF_INTEREST).otherwise(IN_ANALYSIS)
