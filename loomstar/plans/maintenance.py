"""Keep the warehouse in order between loads: unite customers that are stored twice, and free replaced versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import report_period
from ..schemas import CUSTOMER, FACT, FACT_KEY, WAREHOUSE_SCHEMAS
from ..session import new_work_dir
from ..sources import conformed_rows, read_sources
from ..sources.store import TableStore, stage
from .refresh import MartStore, refresh_mart
from .warehouse import (
    NEXT_BATCH_TS,
    NIGHTLY_BATCH_TS,
    QUARANTINE,
    current_warehouse,
    is_split,
    load_batch,
    load_rows,
    next_night_rows,
    open_store,
)


def normalised_email(email: str | Column) -> Column:
    """An e-mail in lower case, without white space around it."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+\z", ""))


def repeated_persons(customers: DataFrame) -> DataFrame:
    """One customer row for each normalised e-mail that several rows have, and ``merged_customers``, their number.

    The smallest id stays: ids only grow, so it is the one in use for longest. Name, address
    and birthday come from the row written last. Missing and blank e-mails identify nobody.
    """
    details = ["customer_name", "customer_address", "customer_birthday"]
    latest = F.max_by(F.struct(*details), F.struct("load_dttm", -F.col("customer_id")))
    return (customers.groupBy(normalised_email("customer_email").alias("customer_email"))
            .agg(F.min("customer_id").alias("customer_id"), latest.alias("d"), F.count(F.lit(1)).alias("merged_customers"))
            .filter((F.col("customer_email") != "") & (F.col("merged_customers") > 1))
            .select("customer_id", "customer_email", *[F.col(f"d.{c}") for c in details], "merged_customers"))


def repoint_orders(orders: DataFrame, redirect: DataFrame, merged_at: dt.datetime) -> DataFrame:
    """The orders of the customers in ``redirect`` (``customer_id, kept_id``), under the ids that are kept.

    Orders that then agree on the fact's key become the one written last; ``orders`` says how many
    there were. Those with a missing key column agree with none.
    """
    values = [c for c in FACT.columns if c not in FACT_KEY]
    moved = (orders.join(redirect, "customer_id").withColumn("moved", F.col("customer_id") != F.col("kept_id"))
             .withColumn("customer_id", F.col("kept_id")))
    keyless = F.when(F.greatest(*[F.col(c).isNull() for c in FACT_KEY]), F.struct(F.col("order_id"), F.monotonically_increasing_id()))
    united = (moved.withColumn("keyless", keyless).groupBy(*FACT_KEY, "keyless")
              .agg(F.max_by(F.struct(*values), F.struct("load_dttm", -F.col("order_id"))).alias("v"),
                   F.count(F.lit(1)).alias("orders"), F.max("moved").alias("moved")))
    written = F.when(F.col("moved") | (F.col("orders") > 1), F.lit(merged_at)).otherwise(F.col("v.load_dttm"))
    return united.select(*FACT_KEY, *[F.col(f"v.{c}") for c in values if c != "load_dttm"],
                         written.cast("timestamp").alias("load_dttm"), "orders")


def merge_duplicate_customers(store: TableStore, merged_at: dt.datetime) -> DataFrame:
    """Unite customers whose e-mails differ only in case or white space around them, and repoint their orders.

    ``d_customer`` and the months of ``f_order`` that hold such orders are written anew and
    become current together. What changed gets ``merged_at`` as its load time, so the next
    mart refresh recomputes these customers. Returns one row per united person.
    """
    spark, snapshot, tables = store.spark, store.current_paths(), current_warehouse(store)
    customers = tables["d_customer"]
    persons = stage(repeated_persons(customers), "persons", store.folders)
    people = persons.select("customer_email", F.col("customer_id").alias("kept_id"))
    by_email = customers.withColumn("_email", normalised_email("customer_email"))
    redirect = stage(by_email.join(people.withColumnRenamed("customer_email", "_email"), "_email")
                     .groupBy("customer_id").agg(F.min("kept_id").alias("kept_id")), "redirect", store.folders)
    orders = stage(repoint_orders(tables["f_order"], redirect, merged_at), "repointed", store.folders)
    if persons.limit(1).count():
        version = store.last_version() + 1
        others = by_email.join(people.select(F.col("customer_email").alias("_email")), "_email", "left_anti")
        united = persons.withColumn("load_dttm", F.lit(merged_at).cast("timestamp"))
        customer_rows = others.select(*CUSTOMER.columns).unionByName(united.select(*CUSTOMER.columns))
        months = [r[0] for r in orders.select(report_period()).distinct().collect()]
        untouched = store.read("f_order", months, snapshot).join(redirect, "customer_id", "left_anti")
        fact = untouched.select(*FACT.columns).unionByName(orders.select(*FACT.columns))
        store.commit(version, {
            "d_customer": store.write("d_customer", customer_rows, version, "customer_id"),
            "f_order": store.write_parts("f_order", fact, version, report_period(), "order_id"),
        }, replaced=() if is_split(snapshot) else ("f_order",))
    counts = orders.groupBy("customer_id").agg(F.sum("orders").alias("before"), F.count(F.lit(1)).alias("after"))
    return (persons.join(counts, "customer_id", "left")
            .select("customer_email", "customer_id", "merged_customers",
                    F.coalesce("before", F.lit(0)).alias("orders_before"), F.coalesce("after", F.lit(0)).alias("orders_after")))


def storage_figures(warehouse: TableStore, mart: MartStore) -> DataFrame:
    """Per table, the rows that a reader gets and the rows in everything that is stored for it."""
    rows = []
    for name in WAREHOUSE_SCHEMAS:
        stored = warehouse.stored(name)
        current = warehouse.read(name).count()
        # A table that was never written here is read from where the warehouse started.
        rows.append((name, current, current if stored is None else stored.count()))
    stored = mart.stored()
    rows.append(("customer_mart", mart.mart().count(), 0 if stored is None else stored.count()))
    return warehouse.spark.createDataFrame(rows, "target string, current_rows bigint, stored_rows bigint")


# Jobs over a folder holding the shop exports and the warehouse before the batch.

def merge_duplicate_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch, then unite customers that are stored twice; one row per united person."""
    store = open_store(spark, new_work_dir(spark, "warehouse"), data_dir)
    load_batch(spark, read_sources(spark, data_dir), store, NIGHTLY_BATCH_TS, on_conflict="skip")
    return merge_duplicate_customers(store, NIGHTLY_BATCH_TS)


def remove_superseded_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh on two nights, then free what they replaced or staged; what is left per table."""
    warehouse = open_store(spark, new_work_dir(spark, "warehouse"), data_dir)
    mart = MartStore(spark, new_work_dir(spark, "mart"))
    nights = [(conformed_rows(read_sources(spark, data_dir)), NIGHTLY_BATCH_TS), (next_night_rows(spark, data_dir), NEXT_BATCH_TS)]
    for rows, batch_ts in nights:
        load_rows(warehouse, rows, batch_ts)
        refresh_mart(current_warehouse(warehouse), mart, batch_ts)
    warehouse.remove_superseded(keep=(QUARANTINE,))
    mart.remove_superseded()
    return storage_figures(warehouse, mart)
