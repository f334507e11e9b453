"""Key checks on the warehouse tables: repeated ids or business keys, and fact
rows pointing to missing dimension rows. Each is an aggregation or an anti
join; an empty result passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import duplicate_keys, missing_references
from ..schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS, FACT, PRODUCT
from ..sources import read_warehouse, union_all
from .audit import typed_key_text


def primary_key_violations(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Surrogate ids and business keys carried by more than one row, per table."""
    parts = []
    for spec in (*DIMENSIONS, FACT):
        table = warehouse[spec.table]
        for kind, keys in (("id", (spec.id_column,)), ("business", spec.business_key)):
            parts.append(duplicate_keys(table, list(keys)).select(
                F.lit(spec.table).alias("table_name"), F.lit(kind).alias("key_kind"),
                typed_key_text(keys).alias("key_text"), "occurrences"))
    return union_all(parts)


def foreign_key_violations(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose product, craftsman or customer id has no dimension row."""
    fact = warehouse["f_order"]
    parts = []
    for spec in (PRODUCT, CRAFTSMAN, CUSTOMER):
        c = spec.id_column
        parts.append(missing_references(fact, warehouse[spec.table], c, c).select(
            "order_id", F.lit(c).alias("column_name"), F.col(c).alias("missing_id")))
    return union_all(parts)


def primary_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids and business keys in the warehouse tables."""
    return primary_key_violations(read_warehouse(spark, data_dir))


def foreign_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows pointing to missing dimension rows."""
    return foreign_key_violations(read_warehouse(spark, data_dir))
