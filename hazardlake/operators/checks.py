"""Data quality checks for row conditions, key uniqueness and referential integrity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import all_matches, any_of, union_all
from hazardlake.operators.dedup import find_duplicate_keys
from hazardlake.operators.lookups import skew_safe


class DataQualityError(RuntimeError):
    """Raised when written data violates a constraint that the job guarantees."""


def find_orphans(child_df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose non-null `column` has no match in the single column of `parent_keys`."""
    return child_df.filter(F.isnotnull(column)).join(
        parent_keys.toDF(column), column, "anti"
    )


def count_orphans_by_key(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return `missing_key` and `child_rows` for each non-null orphan key. Both inputs must have a single column."""
    key_counts = (
        child_keys.toDF("missing_key")
        .dropna()
        .groupBy("missing_key")
        .agg(F.count("*").alias("child_rows"))
    )
    return key_counts.join(parent_keys.toDF("missing_key"), "missing_key", "anti")


def validate_dimension_keys(fact: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise `DataQualityError` if a non-null fact key has no dimension row or a dimension key is duplicated."""
    all_keys = (
        fact.select(key, F.lit(0).alias("members"))
        .dropna()
        .union(dimension.select(key, F.lit(1)))
    )
    violation = (
        all_keys.groupBy(key)
        .agg(F.sum("members").alias("members"))
        .filter(F.col("members") != 1)
        .first()
    )
    if violation:
        raise DataQualityError(
            f"{key} {violation[key]!r} has {violation['members']} dimension rows instead of one"
        )


@dataclass(frozen=True)
class TableChecks:
    """Named data quality tests for one table. Test names must not contain commas.

    `conditions` are true for failing rows. `unique` lists keys that must be unique, ignoring keys that
    contain a null. `foreign_keys` pairs a column with a DataFrame of its allowed values.
    """

    table_name: str
    rows: DataFrame
    conditions: Mapping[str, Column] = field(default_factory=dict)
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    foreign_keys: Mapping[str, tuple[str, DataFrame]] = field(default_factory=dict)

    def failures(self) -> DataFrame:
        """Return one row per test and failing row, with the full row as JSON."""
        failure_dfs = []
        if self.conditions:
            failed_test = F.explode(F.split(all_matches(self.conditions), ","))
            failure_dfs.append(
                self.rows.filter(any_of(self.conditions.values())).withColumn(
                    "_test", failed_test
                )
            )
        for name, key in self.unique.items():
            duplicates = self.rows.join(
                skew_safe(find_duplicate_keys(self.rows, key)), list(key), "semi"
            )
            failure_dfs.append(duplicates.withColumn("_test", F.lit(name)))
        for name, (column, parent_keys) in self.foreign_keys.items():
            failure_dfs.append(
                find_orphans(self.rows, column, parent_keys).withColumn(
                    "_test", F.lit(name)
                )
            )
        return union_all(failure_dfs).select(
            F.lit(self.table_name).alias("table_name"),
            F.col("_test").alias("test_name"),
            row_as_json(self.rows.columns).alias("failing_row"),
        )

    def tests(self) -> DataFrame:
        """Return one row per test with the number of rows tested, even for an empty table."""
        test_names = [*self.conditions, *self.unique, *self.foreign_keys]
        return self.rows.agg(F.count("*").alias("tested_rows")).select(
            F.lit(self.table_name).alias("table_name"),
            F.explode(F.lit(test_names)).alias("test_name"),
            "tested_rows",
        )


def summarise_checks(suite: Sequence[TableChecks], failures: DataFrame) -> DataFrame:
    """Return row counts and a pass/fail status for every test, given the suite's failing rows."""
    counts = union_all(
        [
            *(checks.tests() for checks in suite),
            failures.select("table_name", "test_name"),
        ]
    )
    return (
        counts.groupBy("table_name", "test_name")
        .agg(
            F.max("tested_rows").alias("tested_rows"),
            F.count_if(F.col("tested_rows").isNull()).alias("failed_rows"),
        )
        .withColumn(
            "status", F.when(F.col("failed_rows") > 0, "fail").otherwise("pass")
        )
    )


def row_as_json(columns: Sequence[str]) -> Column:
    """Serialize a row as JSON for a diagnostic table, preserving nulls and microsecond timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.to_json(F.struct(*columns), options)
