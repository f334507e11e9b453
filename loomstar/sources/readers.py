"""Scans of the shop exports and warehouse tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from ..session import bound_tasks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema; column pruning and filter
    pushdown still apply, and a missing or retyped column fails at the scan."""
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One shop export, read with its declared schema."""
    return read_table(spark, table_path(data_dir, name), SOURCE_SCHEMAS[name])


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All eight shop exports of a batch folder, by table name. Spark is told to keep the tasks over them small."""
    bound_tasks(spark)
    return {name: read_source(spark, data_dir, name) for name in SOURCE_SCHEMAS}


def read_warehouse_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A dimension or the fact table, read with its declared schema."""
    return read_table(spark, table_path(data_dir, name), WAREHOUSE_SCHEMAS[name])


def read_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three dimensions and the fact, by table name."""
    return {name: read_warehouse_table(spark, data_dir, name) for name in WAREHOUSE_SCHEMAS}
