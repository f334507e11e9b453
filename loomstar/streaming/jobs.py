"""Structured Streaming versions of the ingest, audit and report jobs.

Order exports are read as file streams with their declared schemas; catalogue,
craftsman and customer tables are static and joined to each micro-batch.
Progress (source offsets and operator state) lives in a checkpoint folder, and
every sink writes one folder per micro-batch id with ``overwrite``: a batch
replayed after a crash rewrites its own folder with the same rows, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import report_period
from ..operators.quality import complete_rows, null_rows
from ..plans.audit import with_every_shop
from ..plans.refresh import report_for
from ..plans.star import star_rows
from ..schemas import (
    MART_COLUMNS,
    MART_SCHEMA,
    REQUIRED_COLUMNS,
    SHOPS,
    SOURCE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    WIDE_COLUMNS,
    WIDE_SCHEMA,
)
from ..session import new_work_dir
from ..sources import (
    conform_catalog,
    conform_external,
    conform_normalized,
    conform_wide,
    read_source,
    read_warehouse_table,
    table_path,
    union_all,
)
from ..sources.store import try_read

# The order export of each shop, read as a stream.
ORDER_STREAMS = {"shop1": "src1_wide", "shop2": "src2_orders_customers",
                 "shop3": "src3_orders", "acquired": "ext_products_orders"}


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def row_key(columns: list[str]) -> F.Column:
    """A fixed-size digest of a whole row (NULL and empty text differ), so
    de-duplication state holds 64 characters per row instead of its text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def conformed_streams(spark: SparkSession, order_paths: dict[str, str], static_dir: str,
                      max_files: int | None = None) -> dict[str, DataFrame]:
    """Each shop's conformed rows as a stream: order exports streamed, the
    lookup tables static."""
    s = {shop: read_stream(spark, order_paths[shop], SOURCE_SCHEMAS[ORDER_STREAMS[shop]], max_files)
         for shop in SHOPS}
    lookups = {name: read_source(spark, static_dir, name)
               for name in ("src2_masters_products", "src3_craftsmen", "src3_customers", "ext_customers")}
    return {
        "shop1": conform_wide(s["shop1"]),
        "shop2": conform_catalog(lookups["src2_masters_products"], s["shop2"]),
        "shop3": conform_normalized(s["shop3"], lookups["src3_craftsmen"], lookups["src3_customers"]),
        "acquired": conform_external(s["acquired"], lookups["ext_customers"]),
    }


def _write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id}")


def start_ingest(spark: SparkSession, order_paths: dict[str, str], static_dir: str, out_root: str,
                 checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Conform, de-duplicate and stage order rows as they land; rows missing a
    required value go to ``<out_root>/quarantine``, the rest to ``<out_root>/staged``."""
    shops = conformed_streams(spark, order_paths, static_dir, max_files)
    rows = union_all([shops[s] for s in SHOPS]).withColumn("_key", row_key(WIDE_COLUMNS))
    unique = rows.dropDuplicates(["_key"]).drop("_key")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(complete_rows(batch, REQUIRED_COLUMNS), f"{out_root}/staged", epoch_id)
        _write_epoch(null_rows(batch, REQUIRED_COLUMNS), f"{out_root}/quarantine", epoch_id)

    writer = unique.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_epochs(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch folders of an append-style sink."""
    df = try_read(spark, root, schema)
    return df.select(*schema.names) if df is not None else spark.createDataFrame([], schema)


def read_latest_epoch(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The newest micro-batch folder (of those ``before`` one) of a sink that rewrites its full result each batch."""
    df = try_read(spark, root)
    if df is None:
        return spark.createDataFrame([], schema)
    last = (df if before is None else df.filter(F.col("epoch") < before)).agg(F.max("epoch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/epoch={last}")


def start_status_counts(spark: SparkSession, fact_path: str, out_root: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running orders per creation month and status (NULL status its own group)."""
    facts = read_stream(spark, fact_path, WAREHOUSE_SCHEMAS["f_order"], max_files)
    counts = (facts.groupBy(report_period().alias("report_period"), "order_status")
              .agg(F.count(F.lit(1)).alias("orders")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda b, e: _write_epoch(b, out_root, e))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_audit_counts(spark: SparkSession, order_paths: dict[str, str], static_dir: str,
                       out_root: str, checkpoint: str, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Running NULL counts per shop and required column over distinct conformed rows."""
    shops = conformed_streams(spark, order_paths, static_dir, max_files)
    tagged = union_all([shops[s].withColumn("source", F.lit(s)) for s in SHOPS])
    unique = (tagged.withColumn("_key", row_key(WIDE_COLUMNS + ["source"]))
              .dropDuplicates(["_key"]).drop("_key"))
    wide = unique.groupBy("source").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS],
        F.count(F.lit(1)).alias("total_rows"))
    pairs = ", ".join(f"'{c}', `{c}`" for c in REQUIRED_COLUMNS)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        stacked = batch.select("source", "total_rows", F.expr(
            f"stack({len(REQUIRED_COLUMNS)}, {pairs}) as (column_name, null_rows)"))
        _write_epoch(with_every_shop(stacked), out_root, epoch_id)

    writer = (wide.writeStream.outputMode("complete").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_mart_refresh(spark: SparkSession, fact_path: str, dim_dir: str, out_root: str,
                       checkpoint: str, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the customer report current as fact rows stream in.

    Each micro-batch appends its fact rows to the history, recomputes the
    report of the customers it touches over their full history (the favourite
    craftsman spans all months, so all their months are rewritten), and writes
    the mart's next version: untouched customers' rows carried over, touched
    customers' rows replaced.
    """
    facts = read_stream(spark, fact_path, WAREHOUSE_SCHEMAS["f_order"], max_files)
    dims = {name: read_warehouse_table(spark, dim_dir, name)
            for name in ("d_customer", "d_product", "d_craftsman")}
    fact_schema = WAREHOUSE_SCHEMAS["f_order"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, f"{out_root}/facts", epoch_id)
        history = read_epochs(spark, f"{out_root}/facts", fact_schema)
        touched = batch.select("customer_id").distinct()
        star = star_rows({**dims, "f_order": history})
        fresh = report_for(star, dims["d_customer"], touched)
        # A batch that is replayed after a stop must not read the folder that it writes anew.
        previous = read_latest_epoch(spark, f"{out_root}/mart", MART_SCHEMA, before=epoch_id) if epoch_id > 0 \
            else spark.createDataFrame([], MART_SCHEMA)
        kept = previous.join(touched, "customer_id", "left_anti")
        _write_epoch(kept.unionByName(fresh.select(*MART_COLUMNS)), f"{out_root}/mart", epoch_id)

    writer = facts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_path(data_dir: str, table: str) -> str:
    """A table as a file-stream source: a glob matching the table's file or the
    files landing in its folder (a plain file path is not a stream source)."""
    return table_path(data_dir, table) + "*"


def _order_paths(data_dir: str) -> dict[str, str]:
    return {shop: stream_path(data_dir, table) for shop, table in ORDER_STREAMS.items()}


# Jobs over a folder of exports and warehouse tables: each runs its stream
# until all present input is processed and returns the sink's final result.

def stream_source_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order rows after ingesting every export present."""
    root = new_work_dir(spark, "ingest")
    _run(start_ingest(spark, _order_paths(data_dir), data_dir, root, f"{root}/_checkpoint"))
    return read_epochs(spark, f"{root}/staged", WIDE_SCHEMA)


def stream_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per creation month and status after streaming the fact table."""
    root = new_work_dir(spark, "status-counts")
    _run(start_status_counts(spark, stream_path(data_dir, "f_order"), f"{root}/out", f"{root}/_checkpoint"))
    return read_latest_epoch(spark, f"{root}/out",
                             "report_period string, order_status string, orders bigint")


def stream_audit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per shop and column after streaming every export present."""
    root = new_work_dir(spark, "audit-counts")
    _run(start_audit_counts(spark, _order_paths(data_dir), data_dir, f"{root}/out", f"{root}/_checkpoint"))
    return read_latest_epoch(spark, f"{root}/out",
                             "source string, column_name string, null_rows bigint, total_rows bigint")


def stream_mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer report after streaming the fact table into the mart."""
    root = new_work_dir(spark, "stream-mart")
    _run(start_mart_refresh(spark, stream_path(data_dir, "f_order"), data_dir, root, f"{root}/_checkpoint"))
    return read_latest_epoch(spark, f"{root}/mart", MART_SCHEMA)
