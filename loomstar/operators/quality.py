"""Data quality checks: missing values, repeated keys, dangling references.

Parquet enforces none of the NOT NULL, primary-key or foreign-key rules a
warehouse declares, so each becomes a query that returns its violations;
an empty result passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows where at least one required column is NULL."""
    return df.filter(any_null(required))


def complete_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows where every required column is filled.

    Written as one test on the list of NULL columns rather than as a
    conjunction of ``isNotNull``: with many columns flowing through unions and
    joins, Catalyst's constraint inference would otherwise expand the
    conjunction across every alias and stall planning.
    """
    return df.filter(F.size(null_column_names(required)) == 0)


def null_column_names(required: list[str]) -> Column:
    """The names of the required columns that are NULL in a row, in column order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))


def null_counts(df: DataFrame, columns: list[str], group_cols: list[str] | None = None,
                name_col: str = "column_name", count_col: str = "null_rows",
                total_col: str | None = None) -> DataFrame:
    """NULLs per column (and group) in one pass, one output row per column.

    A single aggregate computes every counter; ``stack`` then turns the wide
    row into one row per column, with 0 where a column has no NULLs.
    """
    group_cols = group_cols or []
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    if total_col:
        aggs.append(F.count(F.lit(1)).alias(total_col))
    wide = df.groupBy(*group_cols).agg(*aggs)
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    stacked = F.expr(f"stack({len(columns)}, {pairs}) as ({name_col}, {count_col})")
    keep = group_cols + ([total_col] if total_col else [])
    return wide.select(*keep, stacked)


def duplicate_keys(df: DataFrame, keys: list[str], count_alias: str = "occurrences") -> DataFrame:
    """Key values carried by more than one row, with how many rows carry them."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias))
              .filter(F.col(count_alias) > 1))


def missing_references(child: DataFrame, parent: DataFrame, child_key: str,
                       parent_key: str) -> DataFrame:
    """Child rows whose reference has no parent row (NULL references included)."""
    parent_keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.join(parent_keys, F.col(child_key) == F.col("_pk"), "left_anti")


class QualityError(Exception):
    """A check failed; the write it guards must not happen."""


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise when a violation query returns any row (reads at most one row)."""
    sample = violations.limit(1).collect()
    if sample:
        raise QualityError(f"{what}: {sample[0].asDict()}")
