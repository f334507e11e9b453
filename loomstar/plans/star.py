"""The star join: one analysable row per fact row.

``f_order`` is inner-joined to the three dimensions on their surrogate ids, so
fact rows lacking a partner drop out. Each table's ``load_dttm`` is kept under
its own name for the incremental refresh. Catalyst prunes every column a
caller does not use down to the Parquet scans, and picks broadcast or
sort-merge joins from the dimensions' sizes; adaptive execution splits the
partition of a customer holding a large share of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import completion_days, report_period

LOAD_TIME_COLUMNS = ["fact_load_dttm", "customer_load_dttm", "product_load_dttm", "craftsman_load_dttm"]

ORDER_DETAIL_COLUMNS = [
    "order_id", "customer_id", "product_id", "craftsman_id", "product_type", "product_price",
    "order_status", "order_created_date", "order_completion_date", "days_to_complete",
    "report_period",
]


def star_rows(warehouse: dict[str, DataFrame]) -> DataFrame:
    """The fact joined to its dimensions, with derived days and month."""
    f = warehouse["f_order"].withColumnRenamed("load_dttm", "fact_load_dttm")
    cu = warehouse["d_customer"].withColumnRenamed("load_dttm", "customer_load_dttm")
    pr = warehouse["d_product"].withColumnRenamed("load_dttm", "product_load_dttm")
    cr = warehouse["d_craftsman"].withColumnRenamed("load_dttm", "craftsman_load_dttm")
    return (f.join(cu, "customer_id", "inner")
             .join(pr, "product_id", "inner")
             .join(cr, "craftsman_id", "inner")
             .withColumn("days_to_complete", completion_days())
             .withColumn("report_period", report_period()))


def order_detail(star: DataFrame) -> DataFrame:
    """The star's order columns with completion days and report month."""
    return star.select(*ORDER_DETAIL_COLUMNS)


def last_load_time(star: DataFrame) -> F.Column:
    """The latest of a star row's four load times."""
    return F.greatest(*[F.col(c) for c in LOAD_TIME_COLUMNS])
