"""Helpers for composing column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite doubles with null (Spark orders NaN above infinity)."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def is_true(condition: ColumnLike) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true; never null."""
    return is_true(reduce(or_, conditions))


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first true condition. Later conditions are not evaluated."""
    case_expr = F
    for name, condition in cases.items():
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in cases.items())
    )


def zero_if_null(name: str) -> Column:
    """Fill null counts from an outer join with 0, keeping the column name."""
    return F.coalesce(name, F.lit(0).cast("bigint")).alias(name)


def count_distinct_among(column: ColumnLike, values: Iterable[str]) -> Column:
    """Count how many of a few known values occur in each group. Avoids the extra shuffle of a distinct count."""
    return sum(F.max((as_column(column) == value).cast("bigint")) for value in values)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, so a payload is
    parsed once per predicate. It does not inline through a generator, so a single-row `inline`
    acts as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, computed.alias("_computed")).select(
        *passthrough_cols, F.inline(F.array("_computed"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
