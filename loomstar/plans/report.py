"""The customer report mart: per customer and month, what was spent and on what.

One aggregation over grouping sets reads the star once and pre-aggregates before its
shuffle: per customer and month (spend, fee, order count, mean price, median
completion days, status counts), per customer, month and category, and per customer
and craftsman. Its result has few rows per customer. The favourite category and
craftsman are picked from it with all of a customer's rows in one place. Customer
details are attached last, so the wide text columns never travel through the big shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import mean_price, platform_fee, rounded_days, status_counts
from ..schemas import CUSTOMER_COLUMNS, MART_COLUMNS, MART_SCHEMA
from ..sources import read_warehouse
from .star import star_rows

GRAINS = ("customer_month", "customer")


def monthly_measures(detail: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spend, fee, count, mean price, median days and status counts per group."""
    keys = keys or ["customer_id", "report_period"]
    return (detail.groupBy(*keys)
            .agg(F.sum("product_price").alias("_money"),
                 F.count(F.lit(1)).alias("count_order"),
                 F.percentile("days_to_complete", 0.5).alias("_median"),
                 *status_counts())
            .select(*keys,
                    F.col("_money").cast("decimal(15,2)").alias("customer_money"),
                    platform_fee("_money").alias("platform_money"),
                    "count_order",
                    mean_price("_money", "count_order").alias("avg_price_order"),
                    rounded_days("_median").alias("median_time_order_completed"),
                    *[c for c in MART_COLUMNS if c.startswith("count_order_")]))


def customer_report_rows(star: DataFrame, customers: DataFrame, grain: str = "customer_month") -> DataFrame:
    """The mart rows for every customer in ``star``.

    ``grain='customer_month'`` gives one row per customer and month with the
    month's favourite category. ``grain='customer'`` keeps each customer's
    latest month and takes the favourite category over all months.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    monthly = grain == "customer_month"
    counters = [c for c in MART_COLUMNS if c.startswith("count_order_")]
    month, kind, maker = ["customer_id", "report_period"], ["customer_id", "product_type"], ["customer_id", "craftsman_id"]
    sets = [month, [*month, "product_type"] if monthly else kind, maker]
    # Which columns a row is grouped by shows in the grouping id: a bit for each column left out.
    left_out = {name: sum(2 ** i for i, c in enumerate(["craftsman_id", "product_type", "report_period"]) if c not in keys)
                for name, keys in zip(("month", "type", "craftsman"), sets)}
    grouped = (star.groupingSets([[F.col(c) for c in keys] for keys in sets],
                                 "customer_id", "report_period", "product_type", "craftsman_id")
               .agg(F.grouping_id().alias("_set"), F.sum("product_price").alias("_money"), F.count(F.lit(1)).alias("count_order"),
                    F.percentile("days_to_complete", 0.5).alias("_median"), *status_counts())
               .repartition("customer_id"))

    def favourite(name: str, column: str) -> F.Column:
        """The value with the most orders, ties to the smallest."""
        return F.min(F.when((F.col("_set") == left_out[name]) & F.col(column).isNotNull(),
                            F.struct((-F.col("count_order")).alias("n"), F.col(column).alias("v"))))

    measures = F.when(F.col("_set") == left_out["month"], F.struct("report_period", "_money", "count_order", "_median", *counters))
    picked = (grouped.groupBy(*(month if monthly else ["customer_id"]))
              .agg(F.max(measures).alias("m"), favourite("type", "product_type").alias("_type"),
                   favourite("craftsman", "craftsman_id").alias("_maker")))
    if monthly:
        # The row without a month holds the customer's favourite craftsman.
        picked = picked.withColumn("_maker", F.min("_maker").over(Window.partitionBy("customer_id"))).filter(F.col("m").isNotNull())
    rows = picked.select("customer_id", "m.*", F.col("_type.v").alias("top_product_type"), F.col("_maker.v").alias("top_craftsman_id"))
    rows = rows.withColumns({
        "customer_money": F.col("_money").cast("decimal(15,2)"), "platform_money": platform_fee("_money"),
        "avg_price_order": mean_price("_money", "count_order"), "median_time_order_completed": rounded_days("_median")})
    return rows.join(customers.select(*CUSTOMER_COLUMNS), "customer_id", "inner").select(*MART_COLUMNS)


def customer_report(warehouse: dict[str, DataFrame], grain: str = "customer_month") -> DataFrame:
    """The full report over the current star schema."""
    return customer_report_rows(star_rows(warehouse), warehouse["d_customer"], grain)


def customer_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: spend, platform fee, status counts, mean price,
    median completion days, favourite category and favourite craftsman."""
    return customer_report(read_warehouse(spark, data_dir))


def customer_report_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer holding its latest month, with the favourite
    category over all months."""
    return customer_report(read_warehouse(spark, data_dir), grain="customer")
