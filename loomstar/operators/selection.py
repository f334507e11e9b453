"""Per-group winners: most frequent value, first row by an order, top-k.

Winners are found with two aggregations instead of a window over raw rows:
count per (group, value) with map-side partial aggregation, then keep the
minimum of ``(-count, value)`` per group. Both steps hold O(1) state per group,
so a hot group (one customer with a third of all orders) is combined on the
map side and never lands in a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import stage


def value_counts(df: DataFrame, group_cols: list[str], value_col: str,
                 count_alias: str = "n", keep_null: bool = False) -> DataFrame:
    """Rows per group and value."""
    rows = df if keep_null else df.filter(F.col(value_col).isNotNull())
    return rows.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_alias))


def winner_from_counts(counts: DataFrame, group_cols: list[str], value_col: str,
                       count_col: str, alias: str, with_count: str | None = None) -> DataFrame:
    """The value with the greatest count per group, ties to the smallest value."""
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(value_col).alias("v")))
    out = counts.groupBy(*group_cols).agg(best.alias("_w"))
    cols = [*group_cols, F.col("_w.v").alias(alias)]
    if with_count:
        cols.append((-F.col("_w.neg")).alias(with_count))
    return out.select(*cols)


def most_frequent(df: DataFrame, group_cols: list[str], value_col: str, alias: str,
                  with_count: str | None = None) -> DataFrame:
    """Most frequent non-NULL value of a column per group, ties to the smallest
    (binary order for text). Groups whose values are all NULL are absent."""
    counts = value_counts(df, group_cols, value_col, "_n")
    return winner_from_counts(counts, group_cols, value_col, "_n", alias, with_count)


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_alias: str = "ranking") -> DataFrame:
    """The first ``n`` rows of each group under an order, numbered from 1.

    ``row_number() <= n`` is planned with a group limit before the shuffle, so
    each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_alias, F.row_number().over(w)).filter(F.col(rank_alias) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_alias: str = "ranking") -> DataFrame:
    """The first ``n`` rows overall, numbered from 1. A distributed top-k:
    each task keeps its best ``n`` rows and only those reach the final sort."""
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_alias, F.row_number().over(w))


def latest_by(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the value columns of the row with the greatest ``order_cols`` tuple
    (arg-max as a single aggregate with constant state per key)."""
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                    F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def rows_up_to(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Per distinct value of a column, how many rows have that value or a smaller one.

    Values are counted, dealt to tasks by range, and summed up within each range; what
    earlier ranges hold is added from a table with one row per range. So no task sees
    the whole table. The ranges are stored, as Spark may draw them differently each time.
    """
    ranges = stage(df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(column)
                   .withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.sum("_n").alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.sum("_n").over(Window.partitionBy("_range").orderBy(column))
    return ranges.withColumn("_within", within).join(offsets, "_range").select(column, (F.col("_before") + F.col("_within")).alias(alias))
