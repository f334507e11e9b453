"""Group customer records that belong to one person.

A record is a distinct (name, e-mail) pair from the warehouse or the batch.
Two records are the same person when their normalised e-mails are equal, or
when their normalised names are equal and they share a real birthday (NULL and
the 1900-01-01 placeholder never count). Persons are the connected groups of
that relation, found by shrinking chains of links; each is keyed by its smallest
normalised e-mail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import normalize_text
from ..operators.graph import smallest_label_of_component
from ..sources import read_sources, read_warehouse_table, union_all
from .audit import loadable_rows

# Placeholder birthday that says nothing about a person.
PLACEHOLDER_BIRTHDAY = dt.date(1900, 1, 1)
RECORD = ["customer_name", "customer_email"]


def customer_records(customers: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Every (name, e-mail, birthday) row of the candidate records."""
    cols = [*RECORD, "customer_birthday"]
    return (union_all([customers.select(*cols), batch_rows.select(*cols)])
            .filter(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull())
            .distinct())


def resolve_persons(records: DataFrame) -> DataFrame:
    """One row per record with ``person_key``, its group's smallest normalised e-mail."""
    email_key = F.concat(F.lit("e:"), normalize_text("customer_email"))
    real_birthday = F.col("customer_birthday").isNotNull() & (
        F.col("customer_birthday") != F.lit(PLACEHOLDER_BIRTHDAY))
    name_key = F.concat(F.lit("n:"), normalize_text("customer_name"), F.lit("|"),
                        F.date_format("customer_birthday", "yyyy-MM-dd"))
    memberships = union_all([
        records.select(*RECORD, email_key.alias("key")),
        records.filter(real_birthday).select(*RECORD, name_key.alias("key")),
    ])
    labels = records.groupBy(*RECORD).agg(F.min(normalize_text("customer_email")).alias("label"))
    persons = smallest_label_of_component(memberships, labels, RECORD)
    return persons.select(*RECORD, F.col("label").alias("person_key"))


def customer_identity_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys for the customer records of the warehouse and the batch."""
    rows = loadable_rows(read_sources(spark, data_dir))
    records = customer_records(read_warehouse_table(spark, data_dir, "d_customer"), rows)
    return resolve_persons(records)
