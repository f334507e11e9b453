"""Audits of a batch of shop exports before it is loaded.

All start from the conformed rows of the four shops. Counting audits use one
aggregation each (``stack`` turns per-column counters into rows); lookups
against the warehouse are equi-joins on business keys, left to Catalyst's
broadcast-or-shuffle choice by size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import key_text, normalize_email
from ..operators.merge import batch_members, conflicting_keys, may_conflict
from ..operators.quality import complete_rows, null_column_names, null_counts, null_rows
from ..schemas import (
    CRAFTSMAN,
    CUSTOMER,
    PRODUCT,
    REQUIRED_COLUMNS,
    SHOP_ORDER_TABLES,
    SHOPS,
    STATUS_COUNT_COLUMNS,
    WIDE_COLUMNS,
    TableSpec,
)
from ..sources.store import stage
from ..sources import (
    conform_catalog,
    conform_external,
    conform_normalized,
    conform_wide,
    conformed_rows,
    read_source,
    read_sources,
    read_warehouse_table,
    shop_rows,
    tagged_shop_rows,
    union_all,
    union_sources,
)

# Key parts are rendered as text by type when a key is reported.
_KEY_TYPES = {
    "customer_name": "string", "customer_email": "string",
    "craftsman_name": "string", "craftsman_email": "string",
    "product_name": "string", "product_description": "string", "product_price": "decimal",
    "order_created_date": "date", "product_id": "bigint", "craftsman_id": "bigint",
    "customer_id": "bigint", "order_id": "bigint",
}

# A batch order is keyed by its three members' business keys and creation date.
ORDER_BATCH_KEY = ("customer_name", "customer_email", "craftsman_name", "craftsman_email",
                   "product_name", "product_description", "product_price", "order_created_date")
ORDER_BATCH = TableSpec("f_order", "order", "order_id", ORDER_BATCH_KEY,
                        ("order_status", "order_completion_date"))


def typed_key_text(keys) -> F.Column:
    return key_text([(k, _KEY_TYPES[k]) for k in keys])


def loadable_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Conformed rows with every required column filled: the rows a load takes, repeats kept.

    Staged as a written table: several steps read it, and later plans start
    from a plain scan instead of four shops' joins.
    """
    return stage(complete_rows(conformed_rows(sources), REQUIRED_COLUMNS), "loadable")


def audit_null_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Conformed rows missing a required value."""
    return null_rows(union_sources(sources), REQUIRED_COLUMNS)


def audit_null_sample(sources: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to ``n`` failing rows for a person to inspect; sorted so the pick repeats."""
    return audit_null_rows(sources).orderBy(*[F.asc_nulls_first(c) for c in WIDE_COLUMNS]).limit(n)


def quarantine_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Failing rows with the names of their NULL required columns."""
    return audit_null_rows(sources).withColumn("null_columns", null_column_names(REQUIRED_COLUMNS))


def every_shop(spark: SparkSession) -> DataFrame:
    """One row per shop, whether or not it sent anything."""
    return spark.createDataFrame([(s,) for s in SHOPS], "source string")


def source_reconciliation(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows received, joined and distinct per shop, and over all shops."""
    shops = shop_rows(sources)
    received = union_all([sources[SHOP_ORDER_TABLES[s]].select(F.lit(s).alias("source")) for s in SHOPS])
    joined = union_all([shops[s].select(F.lit(s).alias("source")) for s in SHOPS])
    # A shop that lost all of its rows is what this report is for, so every shop stays.
    per_shop = (every_shop(received.sparkSession)
                .join(received.groupBy("source").agg(F.count(F.lit(1)).alias("order_rows")), "source", "left")
                .join(joined.groupBy("source").agg(F.count(F.lit(1)).alias("joined_rows")), "source", "left")
                .join(tagged_shop_rows(sources).groupBy("source")
                      .agg(F.count(F.lit(1)).alias("distinct_rows")), "source", "left")
                .fillna(0))
    totals = per_shop.agg(F.sum("order_rows").alias("order_rows"),
                          F.sum("joined_rows").alias("joined_rows")).withColumn("source", F.lit("all"))
    overall = union_sources(sources).agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("source", F.lit("all"))
    return per_shop.unionByName(totals.join(overall, "source")).select(
        "source", "order_rows", "joined_rows", "distinct_rows")


def source_orphans(sources: dict[str, DataFrame]) -> DataFrame:
    """Order rows the conforming joins drop, with the missing partner."""
    def missing(orders, partner, keys, source, reason):
        cond = reduce(lambda a, b: a & b, [orders[k] == partner[k] for k in keys])
        return (orders.join(partner, cond, "left_anti")
                .select(F.lit(source).alias("source"), "order_id", F.lit(reason).alias("reason")))
    s2 = sources["src2_orders_customers"]
    s3 = sources["src3_orders"]
    ext = sources["ext_products_orders"]
    catalog = sources["src2_masters_products"].select("product_id", "craftsman_id").distinct()
    return union_all([
        missing(s2, catalog, ["product_id", "craftsman_id"], "shop2", "missing catalogue entry"),
        missing(s3, sources["src3_craftsmen"].select("craftsman_id"), ["craftsman_id"], "shop3", "missing craftsman"),
        missing(s3, sources["src3_customers"].select("customer_id"), ["customer_id"], "shop3", "missing customer"),
        missing(ext, sources["ext_customers"].select("customer_id"), ["customer_id"], "acquired", "missing customer"),
    ])


def email_case_variants(sources: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """E-mails that differ only in letter case or surrounding blanks."""
    pairs = union_all([
        customers.select("customer_name", "customer_email"),
        union_sources(sources).select("customer_name", "customer_email"),
    ]).filter(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull()).distinct()
    return (pairs.withColumn("normalized_email", normalize_email("customer_email"))
            .groupBy("normalized_email")
            .agg(F.countDistinct("customer_email").alias("variants"),
                 F.countDistinct("customer_name").alias("names"))
            .filter(F.col("variants") >= 2))


def unknown_status_values(sources: dict[str, DataFrame], facts: DataFrame) -> DataFrame:
    """Status texts outside the recognised five, in the batch and the warehouse."""
    known = list(STATUS_COUNT_COLUMNS)
    rows = union_all([
        union_sources(sources).select(F.lit("batch").alias("place"), "order_status"),
        facts.select(F.lit("warehouse").alias("place"), "order_status"),
    ])
    return (rows.filter(F.col("order_status").isNotNull() & ~F.col("order_status").isin(known))
            .groupBy("place", "order_status").agg(F.count(F.lit(1)).alias("row_count")))


def null_counts_by_column(sources: dict[str, DataFrame]) -> DataFrame:
    """NULLs per shop and required column over each shop's distinct conformed rows."""
    counts = null_counts(tagged_shop_rows(sources), REQUIRED_COLUMNS, ["source"], total_col="total_rows")
    return with_every_shop(counts)


def with_every_shop(counts: DataFrame) -> DataFrame:
    """NULL counts with zeros for shops that have no rows."""
    columns = F.explode(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])).alias("column_name")
    return (every_shop(counts.sparkSession).select("source", columns)
            .join(counts, ["source", "column_name"], "left").fillna(0)
            .select("source", "column_name", "null_rows", "total_rows"))


def duplicate_source_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats inside each raw order export."""
    parts = []
    for table in SHOP_ORDER_TABLES.values():
        df = sources[table]
        total = df.agg(F.count(F.lit(1)).alias("all_rows")).withColumn("table_name", F.lit(table))
        unique = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("table_name", F.lit(table))
        parts.append(total.join(unique, "table_name"))
    return union_all(parts).withColumn("repeated_rows", F.col("all_rows") - F.col("distinct_rows"))


def cross_shop_copies(sources: dict[str, DataFrame]) -> DataFrame:
    """Conformed rows produced by two or more shops, with the shops' names."""
    return (tagged_shop_rows(sources).groupBy(*WIDE_COLUMNS)
            .agg(F.sort_array(F.collect_set("source")).alias("shops"))
            .filter(F.size("shops") >= 2)
            .select("order_id", "customer_id", "shops"))


def acquired_shop_overlap(orders: DataFrame, customers: DataFrame, d_customer: DataFrame,
                          d_craftsman: DataFrame) -> DataFrame:
    """How many of the acquired shop's customers and craftsmen are already known."""
    rows = complete_rows(conform_external(orders, customers).distinct(), REQUIRED_COLUMNS)
    parts = []
    for spec, dim in ((CUSTOMER, d_customer), (CRAFTSMAN, d_craftsman)):
        key = list(spec.business_key)
        known = dim.select(*key).distinct().withColumn("_known", F.lit(True))
        marked = rows.select(*key).join(known, key, "left")
        status = F.when(F.col("_known"), F.lit("existing")).otherwise(F.lit("new"))
        parts.append(marked.groupBy(F.lit(spec.entity).alias("entity"), status.alias("status"))
                     .agg(F.countDistinct(*key).alias("members"), F.count(F.lit(1)).alias("orders")))
    return union_all(parts)


def price_change_products(sources: dict[str, DataFrame], d_product: DataFrame) -> DataFrame:
    """Products (name and description) offered at more than one price."""
    cols = ["product_name", "product_description", "product_price"]
    candidates = union_all([d_product.select(*cols), loadable_rows(sources).select(*cols)]).distinct()
    return (candidates.groupBy("product_name", "product_description")
            .agg(F.count("product_price").alias("prices"),
                 F.min("product_price").alias("min_price"),
                 F.max("product_price").alias("max_price"))
            .filter(F.col("prices") >= 2))


def merge_key_conflicts(sources: dict[str, DataFrame]) -> DataFrame:
    """Keys the batch gives more than one tracked tuple; the load refuses such a batch."""
    return key_conflicts(loadable_rows(sources))


def has_key_conflicts(rows: DataFrame) -> bool:
    """Whether loadable rows give any key conflicting values."""
    suspects = union_all([may_conflict(rows, spec) for spec in (CUSTOMER, CRAFTSMAN, PRODUCT, ORDER_BATCH)])
    return bool(suspects.limit(1).count()) and bool(key_conflicts(rows).limit(1).count())


def key_conflicts(rows: DataFrame) -> DataFrame:
    """Conflicting customer, craftsman, product and order keys among loadable rows.

    Keys are compared by their hashes first, so that only rows of suspect ones move between tasks.
    """
    parts = []
    for spec in (CUSTOMER, CRAFTSMAN, PRODUCT, ORDER_BATCH):
        suspects = stage(may_conflict(rows, spec), "suspects")
        suspect_rows = rows.join(suspects, F.xxhash64(*spec.business_key) == F.col("key"), "left_semi")
        conflicts = conflicting_keys(batch_members(suspect_rows, spec), spec)
        parts.append(conflicts.select(F.lit(spec.entity).alias("entity"),
                                      typed_key_text(spec.business_key).alias("key_text"), "variants"))
    return union_all(parts)


# Jobs over a folder of shop exports (and warehouse tables where named).

def union_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four shops conformed and unioned without repeats."""
    return union_sources(read_sources(spark, data_dir))


def conform_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop 1's export as conformed rows."""
    return conform_wide(read_source(spark, data_dir, "src1_wide"))


def conform_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop 2's orders attached to their catalogue entries."""
    s = read_sources(spark, data_dir)
    return conform_catalog(s["src2_masters_products"], s["src2_orders_customers"])


def conform_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop 3's orders attached to their craftsmen and customers."""
    s = read_sources(spark, data_dir)
    return conform_normalized(s["src3_orders"], s["src3_craftsmen"], s["src3_customers"])


def conform_external_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acquired shop's orders attached to their customers."""
    s = read_sources(spark, data_dir)
    return conform_external(s["ext_products_orders"], s["ext_customers"])


def audit_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conformed row missing a required value."""
    return audit_null_rows(read_sources(spark, data_dir))


def audit_null_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five failing rows to inspect."""
    return audit_null_sample(read_sources(spark, data_dir))


def source_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where rows were lost or merged, per shop."""
    return source_reconciliation(read_sources(spark, data_dir))


def source_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows the conforming joins drop."""
    return source_orphans(read_sources(spark, data_dir))


def email_case_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer e-mails split apart only by case or blanks."""
    return email_case_variants(read_sources(spark, data_dir),
                               read_warehouse_table(spark, data_dir, "d_customer"))


def unknown_status_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrecognised status texts in the batch and the warehouse."""
    return unknown_status_values(read_sources(spark, data_dir),
                                 read_warehouse_table(spark, data_dir, "f_order"))


def null_counts_by_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per shop and column."""
    return null_counts_by_column(read_sources(spark, data_dir))


def duplicate_source_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats per raw order export."""
    return duplicate_source_rows(read_sources(spark, data_dir))


def cross_shop_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching the union from several shops."""
    return cross_shop_copies(read_sources(spark, data_dir))


def acquired_shop_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known and new customers and craftsmen of the acquired shop."""
    s = read_sources(spark, data_dir)
    return acquired_shop_overlap(s["ext_products_orders"], s["ext_customers"],
                                 read_warehouse_table(spark, data_dir, "d_customer"),
                                 read_warehouse_table(spark, data_dir, "d_craftsman"))


def price_change_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products offered at several prices."""
    return price_change_products(read_sources(spark, data_dir),
                                 read_warehouse_table(spark, data_dir, "d_product"))


def merge_key_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and fact keys with conflicting batch values."""
    return merge_key_conflicts(read_sources(spark, data_dir))
