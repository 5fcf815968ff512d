"""General-purpose row-level column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(col_names: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in col_names)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def as_int(col_name: str) -> Column:
    """Cast a column to int, failing on values that do not fit regardless of ANSI mode."""
    int_value = F.col(col_name).try_cast("int")
    overflow = F.raise_error(
        F.concat(F.lit(f"{col_name} does not fit an int: "), F.col(col_name))
    )
    return F.when(int_value.eqNullSafe(F.col(col_name)), int_value).otherwise(overflow)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))


def digest(col_names: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash as two longs. Unlike Spark's built-in, it depends on null positions."""
    null_mask = F.array(*(F.isnull(name) for name in col_names))
    return [F.xxhash64(F.lit(salt), null_mask, *col_names) for salt in (1, 2)]


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order; empty if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per mapping of column names to values."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return F.inline(F.array(*structs))
