"""Helpers for building conditional expressions and evaluating expensive expressions only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def switch(key: Column, cases: Mapping[str, object]) -> Column:
    """Build a CASE WHEN expression that maps ``key`` through ``cases``; null if none matches."""
    (first_value, result), *remaining_cases = cases.items()
    case_expr = F.when(key == first_value, result)
    for value, result in remaining_cases:
        case_expr = case_expr.when(key == value, result)
    return case_expr


def first_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies the predicate, or null if none does."""
    return F.get(F.filter(values, predicate), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches. Avoid
    this inside another lambda that feeds a UDF, as Spark then fails to plan the UDF.
    """
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that filters on the resulting column do not recompute it.

    Spark inlines an ordinary column's expression into every filter on it, but not a generator's.
    """
    return F.explode(F.array(value))
