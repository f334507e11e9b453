"""Jobs on batches that conflict, lack rows or are interrupted."""

import glob
import os
import uuid
from decimal import Decimal

import pytest
from compare import normalise, spark_rows
from pyspark.sql import functions as F
from test_streaming import land

from loomstar.operators.quality import QualityError
from loomstar.plans import audit, report, warehouse
from loomstar.session import new_work_dir, shared_dir
from loomstar.sources import read_sources, read_warehouse
from loomstar.streaming import jobs


def test_dimension_merge_ignores_conflicts_of_other_tables(spark, odd):
    before = read_warehouse(spark, odd)["d_customer"]
    after = warehouse.merge_d_customer_job(spark, odd)
    stamped = after.filter(F.col("load_dttm") == F.lit(warehouse.NIGHTLY_BATCH_TS))
    known = stamped.join(before.select("customer_id"), "customer_id", "left_semi").count()
    assert known > 0 and after.count() - before.count() == stamped.count() - known > 0


def test_fact_merge_refuses_conflicting_orders(spark, odd):
    store = warehouse.open_store(spark, new_work_dir(spark, "test"), odd)
    with pytest.raises(QualityError):
        warehouse.load_batch(spark, read_sources(spark, odd), store, warehouse.NIGHTLY_BATCH_TS)
    assert store.last_version() == 0


def test_audits_keep_a_shop_without_rows(spark, odd):
    sources = read_sources(spark, odd)
    sources["ext_customers"] = sources["ext_customers"].limit(0)
    got = {r.source: r for r in audit.source_reconciliation(sources).collect()}
    assert set(got) == {"shop1", "shop2", "shop3", "acquired", "all"}
    assert got["acquired"].order_rows > 0 and got["acquired"].joined_rows == got["acquired"].distinct_rows == 0
    assert got["all"].order_rows == sum(r.order_rows for s, r in got.items() if s != "all")
    counts = audit.null_counts_by_column(sources)
    assert counts.count() == 4 * 18 and counts.filter("source = 'acquired'").agg(F.sum("total_rows")).first()[0] == 0


def test_mean_price_is_rounded_once(spark, sf0001):
    # 400,000 orders whose exact mean lies just below 1.005.
    customers = read_warehouse(spark, sf0001)["d_customer"].orderBy("customer_id").limit(1)
    star = customers.select("customer_id").crossJoin(spark.range(400_000)).selectExpr(
        "customer_id", "'2026-01' as report_period", "'toys' as product_type", "1L as craftsman_id", "3 as days_to_complete",
        "'done' as order_status", "cast(if(id < 1999, 2, 1) as decimal(15,2)) as product_price")
    row = report.customer_report_rows(star, customers).first()
    assert (row.customer_money, row.avg_price_order, row.count_order_done) == (Decimal("401999.00"), Decimal("1.00"), 400_000)


def test_replayed_batch_keeps_the_streaming_mart_whole(spark, odd):
    root = f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}".removeprefix("file:")
    land(spark, read_warehouse(spark, odd)["f_order"], f"{root}/in", 3)

    def run():
        jobs.start_mart_refresh(spark, f"{root}/in", odd, f"{root}/out", f"{root}/ckpt", max_files=1).awaitTermination()

    run()
    # As after a stop between the sink's write and the commit of the last batch.
    last = max(glob.glob(f"{root}/ckpt/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    os.remove(last)
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
    run()
    got = jobs.read_latest_epoch(spark, f"{root}/out/mart", jobs.MART_SCHEMA)
    assert normalise(spark_rows(got)) == normalise(spark_rows(report.customer_report(read_warehouse(spark, odd))))
