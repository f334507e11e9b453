"""Type 1 upserts and surrogate keys on plain Parquet tables.

A merge is computed as joins and written as the table's next version: matched
rows keep their id and take the batch's tracked values (NULLs included),
unmatched batch rows are inserted with new ids, and unmatched stored rows stay.
Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import null_safe_differs
from ..schemas import TableSpec
from ..sources.store import Folders, stage

# Number of hash buckets used to number new rows. It must stay fixed so that a
# re-run numbers the same rows the same way; the offsets table has one row per
# bucket, which bounds what is broadcast.
ID_BUCKETS = 4096


def batch_members(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct attribute tuples (business key plus tracked columns) a batch offers."""
    return rows.select(*spec.attributes).distinct()


def key_equals(left: str, right: str, keys: tuple[str, ...] | list[str]) -> Column:
    """Plain equality on every key column; NULL keys never match."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys])


def conflicting_keys(members: DataFrame, spec: TableSpec, count_alias: str = "variants") -> DataFrame:
    """Business keys that the batch gives more than one tracked tuple.

    ``members`` holds distinct tuples, so rows per key is the number of
    distinct tracked tuples (NULLs equal).
    """
    return (members.groupBy(*spec.business_key).agg(F.count(F.lit(1)).alias(count_alias))
                   .filter(F.col(count_alias) > 1))


def hashes_collide(table: DataFrame, spec: TableSpec) -> bool:
    """Whether different business keys of a table have the same 64-bit hash."""
    keys = table.select(F.xxhash64(*spec.business_key).alias("_key"), *spec.business_key)
    repeated = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key")
    if not repeated.limit(1).count():
        return False
    differ = keys.join(repeated, "_key").distinct().groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return bool(differ.limit(1).count())


def may_conflict(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Hashes of business keys that may have more than one tracked tuple; empty if none has.

    Only hashes are moved between tasks, so ruling conflicts out costs far less than finding them.
    """
    # NULLs don't change a hash, so it also says which columns are NULL.
    tracked = F.xxhash64(*spec.tracked, *[F.col(c).isNull() for c in spec.tracked])
    return (rows.groupBy(F.xxhash64(*spec.business_key).alias("key"))
            .agg(F.min(tracked).alias("least"), F.max(tracked).alias("most")).filter("least < most").select("key"))


def max_id(table: DataFrame, id_column: str) -> int:
    """The greatest stored id, 0 for an empty table (a single collected scalar)."""
    value = table.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, key_cols: list[str], id_column: str, base: int,
               buckets: int = ID_BUCKETS) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...``: distinct, deterministic, distributed.

    Rows are hashed on their key into a fixed number of buckets, numbered by
    key inside each bucket, and shifted by the sizes of the buckets before
    them. The bucket sizes are a table of at most ``buckets`` rows, so the
    running sum over it and its broadcast are bounded whatever the batch size,
    and no step sends all rows through one task. The same rows always get the
    same ids, so re-running a batch writes the same table. Keys must be unique.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets))
    tagged = rows.withColumn("_bucket", bucket)
    local = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols)))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
                 .withColumn(id_column, F.lit(base) + F.col("_offset") + F.col("_rank"))
                 .drop("_bucket", "_rank", "_offset"))


def paired_rows(target: DataFrame, members: DataFrame, spec: TableSpec, folders: Folders | None = None) -> DataFrame:
    """Stored rows and distinct batch tuples, paired by business key and staged.

    Each row has the table's columns, with the batch's tracked values where it has some.
    ``_stored`` and ``_hit`` say whether the row is stored and whether the batch has it,
    ``_changed`` whether the batch gives it other values. One join serves a merge and its figures.
    """
    t, s = target.withColumn("_stored", F.lit(True)).alias("t"), members.withColumn("_hit", F.lit(True)).alias("s")
    stored, hit = F.col("t._stored").isNotNull(), F.col("s._hit").isNotNull()
    changed = reduce(lambda a, b: a | b, [null_safe_differs(f"t.{c}", f"s.{c}") for c in spec.tracked])

    def merged(c: str) -> Column:
        if c in spec.tracked:
            return F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        return F.coalesce(f"t.{c}", f"s.{c}") if c in spec.business_key else F.col(f"t.{c}")

    pairs = t.join(s, key_equals("t", "s", spec.business_key), "full").select(
        *[merged(c).alias(c) for c in spec.columns],
        stored.alias("_stored"), hit.alias("_hit"), (stored & hit & changed).alias("_changed"))
    return stage(pairs, f"{spec.table}-pairs", folders)


def merge_pairs(pairs: DataFrame, spec: TableSpec, batch_ts: dt.datetime, base_id: int) -> DataFrame:
    """The merged table from ``paired_rows``; rows that weren't stored get ids above ``base_id``."""
    ts = F.lit(batch_ts).cast("timestamp")
    written = F.when(F.col("_hit"), ts).otherwise(F.col("load_dttm"))
    kept = pairs.filter("_stored").withColumn("load_dttm", written).select(*spec.columns)
    fresh = pairs.filter("NOT _stored").select(*spec.attributes)
    inserted = assign_ids(fresh, list(spec.business_key), spec.id_column, base_id).withColumn("load_dttm", ts)
    return kept.unionByName(inserted.select(*spec.columns))


def upsert(target: DataFrame, members: DataFrame, spec: TableSpec, batch_ts: dt.datetime) -> DataFrame:
    """Type 1 merge of distinct batch tuples into a stored table.

    Stored rows whose business key is in the batch take the batch's tracked
    values and ``load_dttm = batch_ts`` and keep their id; batch keys not
    stored are added with new ids above every stored id; other stored rows are
    unchanged.
    """
    return merge_pairs(paired_rows(target, members, spec), spec, batch_ts, max_id(target, spec.id_column))
