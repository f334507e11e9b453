"""Reports over the star: spend, fees, statuses, completion times, cohorts.

All of them start from ``order_detail`` (the fact joined to its dimensions)
and are single aggregations with partial aggregation before each shuffle, or
per-group winners built from pre-counted tables. Distinct counts go through
Spark's two-phase distinct aggregation, so a month with many buyers is spread
over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import other_status_count, platform_fee, rounded_days, status_counts, status_is
from ..operators.selection import most_frequent, rows_up_to, top_n, top_n_per_group, value_counts, winner_from_counts
from ..sources import read_warehouse, read_warehouse_table
from ..sources.store import stage
from .report import monthly_measures
from .star import order_detail, star_rows

# Statuses of orders that are still open.
OPEN_STATUSES = ("created", "in progress", "delivery")

# Age bands of open orders, in days: (label, lowest age); ages below 0 count as '0-7'.
BACKLOG_BANDS = (("0-7", None), ("8-30", 8), ("31-90", 31), ("91-365", 91), ("366+", 366))

# Customer age bands in completed years: (label, lowest age).
AGE_BANDS = (("under 25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55),
             ("65 and over", 65))
MAX_PLAUSIBLE_AGE = 110
# Placeholder birthday some shops send instead of NULL.
PLACEHOLDER_BIRTHDAY = dt.date(1900, 1, 1)

MONEY = "decimal(25,2)"


def detail_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_detail(star_rows(read_warehouse(spark, data_dir)))


def monthly_spend(detail: DataFrame) -> DataFrame:
    """Money, fee, order count and mean price per customer and month."""
    return monthly_measures(detail).select(
        "customer_id", "report_period", "customer_money", "platform_money", "count_order",
        "avg_price_order")


def median_completion_days(detail: DataFrame) -> DataFrame:
    """Median days to completion per customer and month, with the rows it used."""
    return (detail.groupBy("customer_id", "report_period")
            .agg(F.percentile("days_to_complete", 0.5).alias("_m"),
                 F.count("days_to_complete").alias("completed_rows"))
            .select("customer_id", "report_period", rounded_days("_m").alias("median_days"),
                    "completed_rows"))


def customer_status_counts(detail: DataFrame) -> DataFrame:
    """Orders per customer, month and recognised status, plus all others."""
    return detail.groupBy("customer_id", "report_period").agg(*status_counts(), other_status_count())


def type_counts(detail: DataFrame) -> DataFrame:
    """Orders per customer and category over all time; NULL is its own category."""
    return value_counts(detail, ["customer_id"], "product_type", "orders", keep_null=True)


def craftsman_counts(detail: DataFrame) -> DataFrame:
    """Orders per customer and craftsman over all time."""
    return value_counts(detail, ["customer_id"], "craftsman_id", "orders", keep_null=True)


def platform_revenue_by_month(detail: DataFrame) -> DataFrame:
    """Marketplace totals per month."""
    done_price = F.when(status_is("done"), F.col("product_price")).otherwise(F.lit(0))
    return (detail.groupBy("report_period")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("product_price").alias("_gross"),
                 F.sum(done_price).alias("_done"),
                 F.countDistinct("customer_id").alias("customers"))
            .select("report_period", "orders",
                    F.col("_gross").cast(MONEY).alias("gross"),
                    platform_fee("_gross").alias("platform_fee"),
                    F.col("_done").cast(MONEY).alias("done_gross"),
                    "customers"))


def _month_index(period: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def customer_cohort_retention(detail: DataFrame) -> DataFrame:
    """Active members per first-order cohort and months since the cohort month."""
    active = detail.select("customer_id", "report_period").distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("report_period").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (active.join(cohorts, "customer_id")
              .withColumn("months_since",
                          (_month_index(F.col("report_period")) - _month_index(F.col("cohort"))).cast("int"))
              .groupBy("cohort", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return months.join(sizes, "cohort").select("cohort", "months_since", "active_customers", "cohort_size")


def top_customers_by_month(detail: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders of each month, ties to the smaller id."""
    spend = detail.groupBy("report_period", "customer_id").agg(
        F.sum("product_price").cast(MONEY).alias("customer_money"))
    ranked = top_n_per_group(spend, ["report_period"],
                             [F.col("customer_money").desc(), F.col("customer_id").asc()], n)
    return ranked.select("report_period", F.col("ranking").cast("int"), "customer_id", "customer_money")


def top_craftsmen_by_revenue(detail: DataFrame, craftsmen: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` craftsmen with most revenue from finished orders."""
    revenue = (detail.filter(status_is("done"))
               .groupBy("craftsman_id")
               .agg(F.sum("product_price").cast(MONEY).alias("revenue"),
                    F.count(F.lit(1)).alias("orders")))
    best = top_n(revenue, [F.col("revenue").desc(), F.col("craftsman_id").asc()], n)
    names = craftsmen.select("craftsman_id", "craftsman_name")
    return (best.join(names, "craftsman_id", "left")
                .select(F.col("ranking").cast("int"), "craftsman_id", "craftsman_name", "revenue", "orders"))


def _band(value: Column, bands) -> Column:
    expr = None
    for label, low in reversed(bands):
        cond = F.lit(True) if low is None else value >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def open_order_backlog(detail: DataFrame, as_of: dt.date) -> DataFrame:
    """Open orders by status and age band on ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("order_created_date"))
    band = _band(age, BACKLOG_BANDS)
    return (detail.filter(F.col("order_status").isin(list(OPEN_STATUSES)))
            .groupBy("order_status", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("product_price").cast(MONEY).alias("open_value")))


def completion_time_by_product_type(detail: DataFrame) -> DataFrame:
    """Median, 90th percentile and mean days to completion per category."""
    done = detail.filter(status_is("done") & (F.col("days_to_complete") >= 0))
    return (done.groupBy("product_type")
            .agg(F.count(F.lit(1)).alias("completed"),
                 F.percentile("days_to_complete", 0.5).alias("_p50"),
                 F.percentile("days_to_complete", 0.9).alias("_p90"),
                 F.avg(F.col("days_to_complete").cast("double")).alias("mean_days"))
            .select("product_type", "completed", rounded_days("_p50").alias("median_days"),
                    rounded_days("_p90").alias("p90_days"), "mean_days"))


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def customer_age_band_spend(detail: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and buyers by the customer's age band when ordering."""
    rows = detail.join(customers.select("customer_id", "customer_birthday"), "customer_id", "inner")
    age = completed_years(F.col("customer_birthday"), F.col("order_created_date"))
    unknown = (F.col("customer_birthday").isNull()
               | (F.col("customer_birthday") == F.lit(PLACEHOLDER_BIRTHDAY))
               | (age < 0) | (age > MAX_PLAUSIBLE_AGE))
    band = F.when(unknown, F.lit("unknown")).otherwise(_band(age, AGE_BANDS))
    return (rows.groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("product_price").cast(MONEY).alias("revenue"),
                 F.countDistinct("customer_id").alias("customers")))


def craftsman_customer_concentration(detail: DataFrame) -> DataFrame:
    """Per craftsman: orders, buyers and the share of the biggest buyer."""
    pairs = value_counts(detail, ["craftsman_id"], "customer_id", "_n")
    top = winner_from_counts(pairs, ["craftsman_id"], "customer_id", "_n", "top_customer_id", "_top_n")
    totals = pairs.groupBy("craftsman_id").agg(F.sum("_n").alias("orders"),
                                               F.count(F.lit(1)).alias("customers"))
    return (totals.join(top, "craftsman_id")
            .select("craftsman_id", "orders", "customers", "top_customer_id",
                    (F.col("_top_n") / F.col("orders")).cast("double").alias("top_customer_share")))


def repeat_purchase_rate(detail: DataFrame) -> DataFrame:
    """Per month, buyers and the share who had ordered in an earlier month."""
    active = detail.select("customer_id", "report_period").distinct()
    first = active.groupBy("customer_id").agg(F.min("report_period").alias("_first"))
    return (active.join(first, "customer_id")
            .groupBy("report_period")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("report_period") > F.col("_first")).alias("returning_customers"))
            .withColumn("returning_share",
                        (F.col("returning_customers") / F.col("customers")).cast("double")))


def customer_lifetime_summary(detail: DataFrame) -> DataFrame:
    """Per customer over all time: months, spend, orders and completion rate."""
    return (detail.groupBy("customer_id")
            .agg(F.min("report_period").alias("first_period"),
                 F.max("report_period").alias("last_period"),
                 F.countDistinct("report_period").alias("active_months"),
                 F.sum("product_price").cast(MONEY).alias("total_money"),
                 F.count(F.lit(1)).alias("orders"),
                 F.count_if(status_is("done")).alias("done_orders"))
            .withColumn("done_share", (F.col("done_orders") / F.col("orders")).cast("double")))


def customer_segments(detail: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they bought.

    A score is the share of customers whose value is at most the customer's own, in fifths, rounded up.
    """
    customers = stage(detail.groupBy("customer_id").agg(
        F.max("order_created_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"),
        F.sum("product_price").cast(MONEY).alias("total_money")), "customers")
    total, out = customers.count(), customers
    for column, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("total_money", "money_score")):
        out = (out.join(rows_up_to(customers, column, "_rank"), column)
               .withColumn(score, F.ceil(5 * F.col("_rank") / F.lit(total)).cast("int")).drop("_rank"))
    return out.select(*customers.columns, "recency_score", "frequency_score", "money_score")


def craftsman_report(detail: DataFrame) -> DataFrame:
    """The report per craftsman and month, with leading category and customer."""
    keys = ["craftsman_id", "report_period"]
    measures = (detail.groupBy(*keys)
                .agg(F.sum("product_price").alias("_money"),
                     F.count(F.lit(1)).alias("count_order"),
                     F.percentile("days_to_complete", 0.5).alias("_median"),
                     F.count_if(status_is("done")).alias("count_order_done"),
                     F.count_if(status_is("not done")).alias("count_order_not_done"))
                .select(*keys, F.col("_money").cast("decimal(15,2)").alias("craftsman_money"),
                        platform_fee("_money").alias("platform_money"), "count_order",
                        rounded_days("_median").alias("median_days"),
                        "count_order_done", "count_order_not_done"))
    top_type = most_frequent(detail, keys, "product_type", "top_product_type")
    top_customer = most_frequent(detail, ["craftsman_id"], "customer_id", "top_customer_id")
    return (measures.join(top_type, keys, "left").join(top_customer, "craftsman_id", "left")
            .select("craftsman_id", "report_period", "craftsman_money", "platform_money",
                    "count_order", "median_days", "count_order_done", "count_order_not_done",
                    "top_product_type", "top_customer_id"))


def product_type_monthly_sales(detail: DataFrame) -> DataFrame:
    """Per category and month: orders, revenue, distinct buyers and craftsmen."""
    return (detail.groupBy("product_type", "report_period")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("product_price").cast(MONEY).alias("revenue"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.countDistinct("craftsman_id").alias("craftsmen")))


def approx_distinct_customers_by_month(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated buyers per month (HyperLogLog++) and exact orders."""
    return (detail.groupBy("report_period")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
                 F.count(F.lit(1)).alias("orders")))


def approx_median_completion_by_craftsman(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median days per craftsman from a mergeable quantile sketch."""
    return (detail.filter(F.col("days_to_complete").isNotNull())
            .groupBy("craftsman_id")
            .agg(F.count(F.lit(1)).alias("completed"),
                 F.percentile_approx("days_to_complete", 0.5, accuracy).cast("double")
                  .alias("median_days_estimate")))


def heavy_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all orders, with their order count.

    One aggregation with map-side combining counts every customer (a hot key
    collapses to one partial count per task); the total is one scalar.
    """
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_estimate"))
    total = orders.count()
    return counts.filter(F.col("orders_estimate") >= F.lit(share * total))


def date_anomaly_tests() -> dict[str, Column]:
    """Each date anomaly of a fact row, by its label."""
    return {
        "completed before created": F.col("order_completion_date") < F.col("order_created_date"),
        "done without completion date": status_is("done") & F.col("order_completion_date").isNull(),
        "completion date while unfinished": ~status_is("done") & F.col("order_completion_date").isNotNull(),
    }


def order_date_anomalies(facts: DataFrame) -> DataFrame:
    """One row per fact row and date anomaly it shows, in one scan."""
    labels = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in date_anomaly_tests().items()]))
    return (facts.select("order_id", "order_status", "order_created_date", "order_completion_date",
                         F.explode(labels).alias("anomaly"))
            .select("order_id", "anomaly", "order_status", "order_created_date", "order_completion_date"))


# Jobs over a folder of warehouse tables.

BACKLOG_AS_OF = dt.date(2027, 1, 5)


def order_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star as one analysable order row with completion days and month."""
    return detail_of(spark, data_dir)


def monthly_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money, fee, orders and mean price per customer and month."""
    return monthly_spend(detail_of(spark, data_dir))


def median_completion_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median completion days per customer and month."""
    return median_completion_days(detail_of(spark, data_dir))


def status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer, month and status."""
    return customer_status_counts(detail_of(spark, data_dir))


def type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer and category."""
    return type_counts(detail_of(spark, data_dir))


def craftsman_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer and craftsman."""
    return craftsman_counts(detail_of(spark, data_dir))


def platform_revenue_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace totals per month."""
    return platform_revenue_by_month(detail_of(spark, data_dir))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by first-order month."""
    return customer_cohort_retention(detail_of(spark, data_dir))


def top_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten biggest spenders per month."""
    return top_customers_by_month(detail_of(spark, data_dir))


def top_craftsmen_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty craftsmen with most revenue from finished orders."""
    wh = read_warehouse(spark, data_dir)
    return top_craftsmen_by_revenue(order_detail(star_rows(wh)), wh["d_craftsman"])


def open_order_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders by status and age on the backlog date."""
    return open_order_backlog(detail_of(spark, data_dir), BACKLOG_AS_OF)


def completion_time_by_product_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion-time statistics per category."""
    return completion_time_by_product_type(detail_of(spark, data_dir))


def customer_age_band_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by customer age band."""
    wh = read_warehouse(spark, data_dir)
    return customer_age_band_spend(order_detail(star_rows(wh)), wh["d_customer"])


def craftsman_customer_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependence of each craftsman on one buyer."""
    return craftsman_customer_concentration(detail_of(spark, data_dir))


def repeat_purchase_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returning buyers per month."""
    return repeat_purchase_rate(detail_of(spark, data_dir))


def customer_lifetime_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer lifetime figures."""
    return customer_lifetime_summary(detail_of(spark, data_dir))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored by recency, frequency and spend, so that marketing can address groups."""
    return customer_segments(detail_of(spark, data_dir))


def craftsman_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report per craftsman and month."""
    return craftsman_report(detail_of(spark, data_dir))


def product_type_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category and month."""
    return product_type_monthly_sales(detail_of(spark, data_dir))


def approx_distinct_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated buyers per month."""
    return approx_distinct_customers_by_month(detail_of(spark, data_dir))


def approx_median_completion_by_craftsman_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median completion days per craftsman."""
    return approx_median_completion_by_craftsman(detail_of(spark, data_dir))


def approx_heavy_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers behind at least 1 % of all fact rows."""
    return heavy_customers(read_warehouse_table(spark, data_dir, "f_order"))


def order_date_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dates contradict their status or each other."""
    return order_date_anomalies(read_warehouse_table(spark, data_dir, "f_order"))
