"""Helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the folder's document table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def fold(key: str, folds: int) -> Column:
    """The fold, from 0, that a key belongs to: the CRC-32 of its text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a result once and keep it in the cluster's shared folder.

    Several later steps can read it, and a lost executor costs no recomputation.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
