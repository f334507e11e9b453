"""Load a batch of shop exports into the star schema with type 1 upserts.

Steps of one load:

1. conform and union the four shops; stage the rows with every required
   column filled, and set the others aside as the quarantine;
2. refuse the whole batch if it gives a business key (or a fact key) two
   different tracked tuples, since the upsert would be ambiguous;
3. merge the three dimensions; write each as its next version;
4. swap the batch's business keys for the merged dimensions' surrogate keys;
5. merge the fact on its key (three surrogate keys and the creation date). It is
   stored by creation month, and only the batch's months are read and written;
6. append the commit rows naming the new versions, last, as one file.

Until step 6 readers see the previous versions, so a failed or stopped load
changes nothing visible and can be re-run. Ids are deterministic, so a re-run
of the same batch writes the same tables.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import null_safe_differs, report_period
from ..operators.merge import (
    assign_ids,
    batch_members,
    conflicting_keys,
    hashes_collide,
    key_equals,
    max_id,
    merge_pairs,
    paired_rows,
    upsert,
)
from ..operators.quality import QualityError, any_null, complete_rows, null_column_names, null_rows, require_empty
from ..schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    FACT_KEY,
    FACT_TRACKED,
    PRODUCT,
    REQUIRED_COLUMNS,
    WAREHOUSE_SCHEMAS,
    WIDE_SCHEMA,
    TableSpec,
)
from ..session import new_work_dir, release_shuffles
from ..sources import conform_wide, conformed_rows, read_sources, read_warehouse
from ..sources.readers import read_table, table_path
from ..sources.store import COMMIT_SCHEMA, Snapshot, TableStore, Written, stage
from .audit import has_key_conflicts, loadable_rows, quarantine_rows

UTC = dt.timezone.utc
# Batch time of the nightly load the jobs below run.
NIGHTLY_BATCH_TS = dt.datetime(2027, 1, 5, 10, 0, tzinfo=UTC)
# Batch time of the load one night later.
NEXT_BATCH_TS = dt.datetime(2027, 1, 6, 10, 0, tzinfo=UTC)
# Orders created before this date are late when they first arrive.
LATE_CUTOFF = dt.date(2026, 10, 1)

QUARANTINE = "quarantine"
LOAD_STATS_SCHEMA = "target string, rows_before bigint, matched bigint, inserted bigint, rows_after bigint"

# A batch order: its three members' business keys, creation date and tracked values.
RESOLVED_COLUMNS = [
    "customer_name", "customer_email", "craftsman_name", "craftsman_email",
    "product_name", "product_description", "product_price",
    "order_created_date", "order_completion_date", "order_status",
]


def merge_dimension(target: DataFrame, rows: DataFrame, spec: TableSpec, batch_ts: dt.datetime) -> DataFrame:
    """Type 1 merge of a batch's members into one dimension; fails on conflicting tuples."""
    members = batch_members(rows, spec)
    require_empty(conflicting_keys(members, spec), f"conflicting {spec.entity} tuples in batch")
    return upsert(target, members, spec, batch_ts)


def resolve_fact_keys(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Batch orders with the merged dimensions' surrogate ids beside their business keys.

    Shop ids and order ids are dropped first, so rows differing only in them
    collapse into one. The business keys are added last, so no other step moves them.
    """
    return with_business_keys(fact_members(with_surrogate_ids(rows, dims)), dims).select(
        *RESOLVED_COLUMNS, "customer_id", "craftsman_id", "product_id")


def with_surrogate_ids(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The surrogate ids, creation date and tracked values of each row, repeats kept.

    ``dims`` must have every business key of the rows, as merged dimensions do. Then hashes find
    the right member, unless two members share one; such a dimension is joined on the keys themselves.
    """
    members = {}
    for spec in (PRODUCT, CUSTOMER, CRAFTSMAN):
        key = F.struct(*spec.business_key) if hashes_collide(dims[spec.table], spec) else F.xxhash64(*spec.business_key)
        members[spec] = F.when(~any_null(list(spec.business_key)), key).alias(f"_{spec.entity}")
    orders = rows.select(*members.values(), "order_created_date", *FACT_TRACKED)
    for spec, key in members.items():
        orders = orders.join(dims[spec.table].select(spec.id_column, key), f"_{spec.entity}").drop(f"_{spec.entity}")
    return orders


def with_business_keys(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orders with their members' business keys beside the surrogate ids, the longest joined last."""
    for spec in (CRAFTSMAN, CUSTOMER, PRODUCT):
        orders = orders.join(dims[spec.table].select(spec.id_column, *spec.business_key), spec.id_column)
    return orders


def fact_members(resolved: DataFrame) -> DataFrame:
    return resolved.select(*FACT_KEY, *FACT_TRACKED).distinct()


def open_store(spark: SparkSession, root: str, seed: str | None) -> TableStore:
    """The warehouse under a folder. A load has many steps, so Spark is told to delete the shuffle files of ended ones."""
    release_shuffles(spark)
    return TableStore(spark, root, seed=seed, schemas=dict(WAREHOUSE_SCHEMAS))


def current_warehouse(store: TableStore) -> dict[str, DataFrame]:
    """The current version of every warehouse table (empty when never written)."""
    out, snapshot = {}, store.current_paths()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        df = store.read(name, snapshot=snapshot)
        out[name] = df if df is not None else store.spark.createDataFrame([], schema)
    return out


class MonthFigures(NamedTuple):
    """What a merge did to the orders created in one month."""

    matched: int = 0
    inserted: int = 0
    changed: int = 0


def is_split(snapshot: Snapshot) -> bool:
    """Whether the fact is stored by creation month."""
    return "f_order" in snapshot and None not in snapshot["f_order"]


def split_fact(store: TableStore) -> None:
    """Store the fact by creation month, so that later merges leave untouched months alone."""
    version, fact = store.last_version() + 1, store.read("f_order")
    written = store.write_parts("f_order", fact, version, report_period(), "order_id")
    store.commit(version, {"f_order": written}, replaced=("f_order",))


def merge_fact(store: TableStore, fact: DataFrame, members: DataFrame, version: int,
               batch_ts: dt.datetime) -> tuple[dict[str, Written], dict[str, MonthFigures]]:
    """Merge batch orders, one per key, into the fact, reading and writing only their creation months.

    A fact that isn't stored by month yet is written whole, split by month. Returns
    the months' new folders (not yet visible) and figures.
    """
    snapshot = store.current_paths()
    if is_split(snapshot):
        months = [r[0] for r in members.select(report_period()).distinct().collect()]
        fact = store.read("f_order", months, snapshot)
        last = max((w.last_id for w in snapshot["f_order"].values()), default=0)
    else:
        last = max_id(fact, "order_id")
    pairs, month = paired_rows(fact, members, FACT, store.folders), report_period().alias("month")
    offered = dict(members.groupBy(month).count().collect())
    figures = {r["month"]: MonthFigures(offered[r["month"]] - r["inserted"], r["inserted"], r["changed"])
               for r in pairs.filter("_hit").groupBy(month).agg(F.count_if(~F.col("_stored")).alias("inserted"),
                                                                F.count_if("_changed").alias("changed")).collect()}
    merged = merge_pairs(pairs, FACT, batch_ts, last)
    return store.write_parts("f_order", merged, version, report_period(), "order_id"), figures


class Load(NamedTuple):
    """Figures of a committed load: per table (rows before, matched, inserted, rows after), and per month of the fact."""

    tables: dict[str, tuple[int, int, int, int]]
    months: dict[str, MonthFigures]


def load_rows(store: TableStore, conformed: DataFrame, batch_ts: dt.datetime, with_fact: bool = True) -> Load | None:
    """Load conformed rows into the store's warehouse; None, and nothing committed, if keys conflict.

    Repeated rows count once. Those without a required value go to the quarantine. The rows are
    staged once, and both kinds are read from there. What a load stages goes when it ends.
    """
    with store.folders.cleared():
        return _load_rows(store, conformed, batch_ts, with_fact)


def _load_rows(store: TableStore, conformed: DataFrame, batch_ts: dt.datetime, with_fact: bool) -> Load | None:
    spark, version, before = store.spark, store.last_version() + 1, current_warehouse(store)
    staged = stage(conformed, "conformed", store.folders)
    rows = complete_rows(staged, REQUIRED_COLUMNS)
    if has_key_conflicts(rows):
        return None
    figures, written, merged, months = {}, {}, {}, {}
    for spec in DIMENSIONS:
        target, members = before[spec.table], stage(batch_members(rows, spec), f"{spec.table}-members", store.folders)
        pairs = paired_rows(target, members, spec, store.folders)
        inserted = pairs.filter("NOT _stored").count()
        matched = members.count() - inserted
        rows_now = merge_pairs(pairs, spec, batch_ts, max_id(target, spec.id_column))
        written[spec.table] = store.write(spec.table, rows_now, version, spec.id_column)
        merged[spec.table] = spark.read.schema(WAREHOUSE_SCHEMAS[spec.table]).parquet(written[spec.table].path)
        after = written[spec.table].rows
        figures[spec.table] = (after - inserted, matched, inserted, after)
    replaced = ()
    if with_fact:
        members = stage(fact_members(with_surrogate_ids(rows, merged)), "resolved", store.folders)
        snapshot = store.current_paths()
        written["f_order"], months = merge_fact(store, before["f_order"], members, version, batch_ts)
        matched, inserted = sum(m.matched for m in months.values()), sum(m.inserted for m in months.values())
        replaced = () if is_split(snapshot) else ("f_order",)
        kept = snapshot["f_order"] if is_split(snapshot) else {}
        after = sum(w.rows for w in {**kept, **written["f_order"]}.values())
        figures["f_order"] = (after - inserted, matched, inserted, after)
    set_aside = null_rows(staged, REQUIRED_COLUMNS).distinct().withColumn("null_columns", null_column_names(REQUIRED_COLUMNS))
    written[QUARANTINE] = store.write(QUARANTINE, set_aside, version)
    figures[QUARANTINE] = (0, 0, written[QUARANTINE].rows, written[QUARANTINE].rows)
    store.commit(version, written, batch_ts, replaced)
    return Load(figures, months)


def load_batch(spark: SparkSession, sources: dict[str, DataFrame], store: TableStore,
               batch_ts: dt.datetime, tables: tuple[str, ...] = ("d_craftsman", "d_product",
                                                                  "d_customer", "f_order"),
               on_conflict: str = "raise") -> DataFrame:
    """Load one batch into the store's warehouse and return per-table figures.

    The dimensions are always merged (the fact needs their keys); the fact is
    merged when ``tables`` names it. Returns one row per target with
    ``rows_before``, ``matched``, ``inserted`` and ``rows_after``.

    A batch that gives a business or fact key two tracked tuples is refused
    before anything is written: ``on_conflict='raise'`` raises
    ``QualityError``; ``'skip'`` returns the unchanged figures (nothing
    matched or inserted) and leaves every table as it was.
    """
    load = load_rows(store, conformed_rows(sources), batch_ts, "f_order" in tables)
    if load is None:
        if on_conflict != "skip":
            raise QualityError("batch gives a key conflicting values")
        sizes = {name: df.count() for name, df in current_warehouse(store).items() if name in tables}
        figures = {**{name: (n, 0, 0, n) for name, n in sizes.items()}, QUARANTINE: (0, 0, 0, 0)}
    else:
        figures = {name: f for name, f in load.tables.items() if name in {*tables, QUARANTINE}}
    return spark.createDataFrame([(name, *f) for name, f in figures.items()], LOAD_STATS_SCHEMA)


def load_history(store: TableStore) -> DataFrame:
    """One row per committed load, from the log: batch time, rows of each table afterwards, and quarantined rows."""
    counts = [F.max(F.when(F.col("table_name") == table, F.col("table_rows"))).alias(name) for table, name in [
        ("d_craftsman", "craftsman_rows"), ("d_product", "product_rows"), ("d_customer", "customer_rows"),
        ("f_order", "order_rows"), (QUARANTINE, "quarantined_rows")]]
    log = store.commits()
    log = log if log is not None else store.spark.createDataFrame([], COMMIT_SCHEMA)
    return (log.filter(F.col("batch_ts").isNotNull()).groupBy("version", F.col("batch_ts").alias("batch_dttm"))
            .agg(*counts).drop("version"))


def new_member_ids(rows: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Business keys of the batch not yet stored, with the ids a merge gives them."""
    keys = rows.select(*spec.business_key).distinct().alias("s")
    fresh = keys.join(target.alias("t"), key_equals("s", "t", spec.business_key), "left_anti")
    return assign_ids(fresh, list(spec.business_key), spec.id_column, max_id(target, spec.id_column))


def scd1_change_log(rows: DataFrame, warehouse: dict[str, DataFrame]) -> DataFrame:
    """Stored attributes a batch overwrites, old and new value side by side."""
    parts = []
    for spec in (CUSTOMER, CRAFTSMAN, PRODUCT):
        members = batch_members(rows, spec).alias("s")
        stored = warehouse[spec.table].alias("t")
        pairs = stored.join(members, key_equals("t", "s", spec.business_key), "inner")
        changes = F.array(*[
            F.when(null_safe_differs(f"t.{c}", f"s.{c}"),
                   F.struct(F.lit(c).alias("attribute"),
                            _as_value_text(f"t.{c}").alias("old_value"),
                            _as_value_text(f"s.{c}").alias("new_value")))
            for c in spec.tracked])
        parts.append(pairs.select(F.lit(spec.entity).alias("dimension"),
                                  F.col(f"t.{spec.id_column}").alias("member_id"),
                                  F.explode(F.array_compact(changes)).alias("c"))
                     .select("dimension", "member_id", "c.attribute", "c.old_value", "c.new_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_value_text(c: str) -> F.Column:
    name = c.split(".")[-1]
    if name.endswith("_birthday"):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def fact_status_changes(resolved: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored orders whose status or completion date the batch changes."""
    b = fact_members(resolved).alias("b")
    f = fact.alias("f")
    changed = null_safe_differs("f.order_status", "b.order_status") | null_safe_differs(
        "f.order_completion_date", "b.order_completion_date")
    return (f.join(b, key_equals("f", "b", FACT_KEY), "inner").filter(changed)
            .select(F.col("f.order_id").alias("order_id"),
                    F.col("f.order_status").alias("old_status"),
                    F.col("b.order_status").alias("new_status"),
                    F.col("f.order_completion_date").alias("old_completion_date"),
                    F.col("b.order_completion_date").alias("new_completion_date")))


def late_arriving_orders(resolved: DataFrame, fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """New orders created before ``cutoff``, per month: orders, buyers, amount."""
    stored = fact.select(*FACT_KEY).distinct().alias("f")
    fresh = (resolved.filter(F.col("order_created_date") < F.lit(cutoff)).alias("r")
             .join(stored, key_equals("r", "f", FACT_KEY), "left_anti"))
    return (fresh.groupBy(report_period().alias("report_period"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.sum("product_price").cast("decimal(25,2)").alias("amount")))


def merged_dimensions(rows: DataFrame, warehouse: dict[str, DataFrame], batch_ts: dt.datetime) -> dict[str, DataFrame]:
    """The three dimensions after merging the batch, staged as written tables.

    For analysis only: a key the batch gives two tuples is kept once per tuple
    here, where a load would refuse the batch.
    """
    return {spec.table: stage(upsert(warehouse[spec.table], batch_members(rows, spec), spec, batch_ts),
                              spec.table)
            for spec in DIMENSIONS}


def fact_with_business_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows described by their members' business keys instead of surrogate ids."""
    return with_business_keys(fact, dims).select("customer_name", "customer_email", "craftsman_name", "craftsman_email",
                      "product_name", "product_description", "product_price", "order_created_date",
                      "order_completion_date", "order_status", "load_dttm", "order_id")


# Jobs over a folder holding the shop exports and the warehouse before the batch.

def _nightly_store(spark: SparkSession, data_dir: str | None) -> TableStore:
    return open_store(spark, new_work_dir(spark, "warehouse"), data_dir)


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch into the warehouse and report what changed per table."""
    store = _nightly_store(spark, data_dir)
    return load_batch(spark, read_sources(spark, data_dir), store, NIGHTLY_BATCH_TS, on_conflict="skip")


def next_night_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed rows that shop 1 sends the following night."""
    return conform_wide(read_table(spark, table_path(data_dir, "src1_next"), WIDE_SCHEMA))


def fact_partitioned_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a night's orders into the fact stored by creation month; what happened to each month.

    ``rewritten`` says whether the month's folder is another one than before. Fails on conflicting orders.
    """
    store = _nightly_store(spark, data_dir)
    split_fact(store)
    before = store.current_paths()["f_order"]
    load = load_rows(store, next_night_rows(spark, data_dir), NEXT_BATCH_TS)
    if load is None:
        raise QualityError("batch gives a key conflicting values")
    rows = []
    for month, written in store.current_paths()["f_order"].items():
        old, done = before.get(month, Written(None, 0)), load.months.get(month, MonthFigures())
        rows.append((month, old.rows, done.matched, done.inserted, written.rows, done.changed, written.path != old.path))
    return spark.createDataFrame(rows, "report_period string, rows_before bigint, matched bigint, inserted bigint, "
                                       "rows_after bigint, changed bigint, rewritten boolean")


def load_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two nights' batches and return the log of loads; a refused batch has no row."""
    store = _nightly_store(spark, data_dir)
    load_rows(store, conformed_rows(read_sources(spark, data_dir)), NIGHTLY_BATCH_TS)
    load_rows(store, next_night_rows(spark, data_dir), NEXT_BATCH_TS)
    return load_history(store)


def initial_load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from scratch out of the full exports."""
    store = _nightly_store(spark, None)
    return load_batch(spark, read_sources(spark, data_dir), store, NIGHTLY_BATCH_TS, on_conflict="skip")


def merge_one_dimension(sources: dict[str, DataFrame], store: TableStore, spec: TableSpec,
                        batch_ts: dt.datetime) -> DataFrame:
    """Merge a batch into one dimension and return it as written.

    Only this dimension's own keys are checked: if the batch gives one of them two
    tuples, ``QualityError`` is raised and nothing is written.
    """
    version = store.last_version() + 1
    merged = merge_dimension(current_warehouse(store)[spec.table], loadable_rows(sources), spec, batch_ts)
    store.commit(version, {spec.table: store.write(spec.table, merged, version, spec.id_column)}, batch_ts)
    return store.read(spec.table)


def _merge_one(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return merge_one_dimension(read_sources(spark, data_dir), _nightly_store(spark, data_dir), spec,
                               NIGHTLY_BATCH_TS)


def merge_d_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """d_customer after the batch's type 1 upsert."""
    return _merge_one(spark, data_dir, CUSTOMER)


def merge_d_craftsman_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """d_craftsman after the batch's type 1 upsert."""
    return _merge_one(spark, data_dir, CRAFTSMAN)


def merge_d_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """d_product after the batch's type 1 upsert."""
    return _merge_one(spark, data_dir, PRODUCT)


def merge_f_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """f_order after the batch's upsert, described by business keys; fails on conflicting orders."""
    store = _nightly_store(spark, data_dir)
    load_batch(spark, read_sources(spark, data_dir), store, NIGHTLY_BATCH_TS)
    wh = current_warehouse(store)
    return fact_with_business_keys(wh["f_order"], wh)


def _merged(spark: SparkSession, data_dir: str):
    rows = loadable_rows(read_sources(spark, data_dir))
    wh = read_warehouse(spark, data_dir)
    dims = merged_dimensions(rows, wh, NIGHTLY_BATCH_TS)
    return rows, wh, dims


def resolve_fact_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch orders with warehouse surrogate keys."""
    rows, _, dims = _merged(spark, data_dir)
    return resolve_fact_keys(rows, dims)


def new_customer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for customers first seen in this batch."""
    rows = loadable_rows(read_sources(spark, data_dir))
    target = read_warehouse(spark, data_dir)["d_customer"]
    return new_member_ids(rows, target, CUSTOMER).select("customer_name", "customer_email", "customer_id")


def scd1_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension attributes this batch overwrites."""
    rows = loadable_rows(read_sources(spark, data_dir))
    return scd1_change_log(rows, read_warehouse(spark, data_dir))


def fact_status_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders whose status or completion date the batch changes."""
    rows, wh, dims = _merged(spark, data_dir)
    return fact_status_changes(with_surrogate_ids(rows, dims), wh["f_order"])


def late_arriving_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders created before the cut-off, per month."""
    rows, wh, dims = _merged(spark, data_dir)
    return late_arriving_orders(resolve_fact_keys(rows, dims), wh["f_order"], LATE_CUTOFF)


def quarantine_conformed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch's rows that miss a required value, with the names of the
    missing columns, to their own table and return it."""
    path = new_work_dir(spark, QUARANTINE)
    quarantine_rows(read_sources(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
