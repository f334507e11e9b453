"""Streams split into several micro-batches and restarted end where the batch jobs end."""

import uuid

from compare import normalise, spark_rows
from pyspark.sql import functions as F

from loomstar.plans.audit import null_counts_by_column
from loomstar.plans.report import customer_report
from loomstar.session import shared_dir
from loomstar.sources import read_sources, read_warehouse
from loomstar.streaming import jobs


def land(spark, df, folder, parts):
    """Write a table as ``parts`` files into a landing folder, one sub-batch at a time."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.mode("append").parquet(folder)


def test_status_counts_survive_restart(spark, odd):
    root = f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    facts = read_warehouse(spark, odd)["f_order"]
    half_a, half_b = facts.randomSplit([0.5, 0.5], seed=7)
    land(spark, half_a, f"{root}/in", 2)
    q = jobs.start_status_counts(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", max_files=1)
    q.awaitTermination()
    land(spark, half_b, f"{root}/in", 2)
    q = jobs.start_status_counts(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", max_files=1)
    q.awaitTermination()
    got = jobs.read_latest_epoch(spark, f"{root}/out", "report_period string, order_status string, orders bigint")
    want = facts.groupBy(F.date_format("order_created_date", "yyyy-MM"), "order_status").count()
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))
    # Four landed files at one file per trigger: the result was built over several micro-batches.
    assert spark.read.parquet(f"{root}/out").select("epoch").distinct().count() >= 3


def test_mart_refresh_stream_equals_report(spark, odd):
    root = f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    facts = read_warehouse(spark, odd)["f_order"]
    land(spark, facts, f"{root}/in", 3)
    q = jobs.start_mart_refresh(spark, f"{root}/in", odd, f"{root}/out", f"{root}/ckpt", max_files=1)
    q.awaitTermination()
    got = jobs.read_latest_epoch(spark, f"{root}/out/mart", jobs.MART_SCHEMA)
    assert normalise(spark_rows(got)) == normalise(spark_rows(customer_report(read_warehouse(spark, odd))))


def test_ingest_and_audit_streams_with_restart(spark, odd):
    root = f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    src = read_sources(spark, odd)
    paths = {}
    for shop, table in jobs.ORDER_STREAMS.items():
        paths[shop] = f"{root}/in/{table}"
        land(spark, src[table], paths[shop], 2)
    for _ in range(2):  # the second start finds nothing new and must add nothing
        jobs.start_ingest(spark, paths, odd, f"{root}/ingest", f"{root}/ckpt-i", max_files=1).awaitTermination()
        jobs.start_audit_counts(spark, paths, odd, f"{root}/audit", f"{root}/ckpt-a",
                                max_files=1).awaitTermination()
    staged = jobs.read_epochs(spark, f"{root}/ingest/staged", jobs.WIDE_SCHEMA)
    want = jobs.stream_source_ingest_job(spark, odd)
    assert normalise(spark_rows(staged)) == normalise(spark_rows(want))
    audit = jobs.read_latest_epoch(spark, f"{root}/audit",
                                   "source string, column_name string, null_rows bigint, total_rows bigint")
    assert normalise(spark_rows(audit)) == normalise(spark_rows(null_counts_by_column(src)))
