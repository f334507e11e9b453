"""Conform the four shops' exports to one 19-column order row.

Each shop ships its orders in a different shape. The conforming joins attach
craftsman, product and customer details so every shop yields the same row;
the union of the four, without repeats, is where both the audit and the
warehouse load start. Joins are plain inner equi-joins: NULL ids never match,
and orders without a partner drop out (``source_orphans`` reports them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import (
    CRAFTSMAN_COLUMNS,
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    SHOPS,
    WIDE_COLUMNS,
)


def conform_wide(wide: DataFrame) -> DataFrame:
    """Shop 1 exports the conformed row already; keep its columns in order."""
    return wide.select(*WIDE_COLUMNS)


def conform_catalog(catalog: DataFrame, orders: DataFrame) -> DataFrame:
    """Shop 2: orders joined to the craftsman-product catalogue on both ids."""
    o, c = orders.alias("o"), catalog.alias("c")
    joined = o.join(c, (F.col("o.product_id") == F.col("c.product_id"))
                    & (F.col("o.craftsman_id") == F.col("c.craftsman_id")), "inner")
    origin = {**{x: "o" for x in ORDER_COLUMNS + CUSTOMER_COLUMNS},
              **{x: "c" for x in CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS}}
    return joined.select(*[F.col(f"{origin[x]}.{x}").alias(x) for x in WIDE_COLUMNS])


def conform_normalized(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Shop 3: orders joined to their craftsman and their customer."""
    o, m, c = orders.alias("o"), craftsmen.alias("m"), customers.alias("c")
    joined = (o.join(m, F.col("o.craftsman_id") == F.col("m.craftsman_id"), "inner")
               .join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner"))
    origin = {**{x: "o" for x in ORDER_COLUMNS + PRODUCT_COLUMNS},
              **{x: "m" for x in CRAFTSMAN_COLUMNS},
              **{x: "c" for x in CUSTOMER_COLUMNS}}
    return joined.select(*[F.col(f"{origin[x]}.{x}").alias(x) for x in WIDE_COLUMNS])


def conform_external(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The acquired shop: orders joined to its customer records."""
    o, c = orders.alias("o"), customers.alias("c")
    joined = o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner")
    origin = {**{x: "o" for x in ORDER_COLUMNS + CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS},
              **{x: "c" for x in CUSTOMER_COLUMNS}}
    return joined.select(*[F.col(f"{origin[x]}.{x}").alias(x) for x in WIDE_COLUMNS])


def shop_rows(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each shop's conformed rows (repeats kept), by shop name."""
    return {
        "shop1": conform_wide(sources["src1_wide"]),
        "shop2": conform_catalog(sources["src2_masters_products"], sources["src2_orders_customers"]),
        "shop3": conform_normalized(sources["src3_orders"], sources["src3_craftsmen"],
                                    sources["src3_customers"]),
        "acquired": conform_external(sources["ext_products_orders"], sources["ext_customers"]),
    }


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def conformed_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """All shops' conformed rows, repeats kept.

    For steps that take distinct values of some columns anyway: they are spared a shuffle of whole rows.
    """
    shops = shop_rows(sources)
    return union_all([shops[s] for s in SHOPS])


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """All shops' conformed rows, each distinct 19-column tuple once (NULLs equal).

    One hash aggregation on all columns; filters placed above it (the audit's
    NULL test) are pushed below the union into each shop's scan.
    """
    return conformed_rows(sources).distinct()


def tagged_shop_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Each shop's distinct conformed rows with a ``source`` column naming the shop."""
    shops = shop_rows(sources)
    return union_all([shops[s].distinct().withColumn("source", F.lit(s)) for s in SHOPS])
