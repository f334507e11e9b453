"""Operators checked against brute-force results on small rows built here."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from loomstar.functions import key_text, platform_fee, mean_price
from loomstar.operators.merge import assign_ids, batch_members, conflicting_keys, may_conflict, upsert
from loomstar.operators.quality import complete_rows, duplicate_keys, null_column_names, null_counts, null_rows
from loomstar.operators.selection import most_frequent, top_n_per_group
from loomstar.plans import audit
from loomstar.schemas import CUSTOMER, DIMENSIONS, PRODUCT, SOURCE_SCHEMAS
from loomstar.session import bound_tasks
from loomstar.sources import conform_external, read_sources


def test_assign_ids_distinct_repeatable_and_independent_of_partitioning(spark):
    rows = spark.createDataFrame([(f"k{i % 997}", i) for i in range(3000)], "k string, v int")
    a = {(r.k, r.v): r.id for r in assign_ids(rows, ["k", "v"], "id", 100).collect()}
    b = {(r.k, r.v): r.id for r in assign_ids(rows.repartition(13), ["k", "v"], "id", 100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 3101))


def test_keys_that_may_conflict(spark):
    day = dt.date(1990, 1, 1)
    rows = [("same", "e", "street 1", day), ("same", "e", "street 1", day), ("address", "e", "street 1", day),
            ("address", "e", "street 2", day), ("birthday", "e", "street 1", day), ("birthday", "e", "street 1", None),
            ("nothing", "e", None, None), ("nothing", "e", None, None), ("once", "e", None, day)]
    df = spark.createDataFrame(rows, "customer_name string, customer_email string, customer_address string, customer_birthday date")
    found = may_conflict(df, CUSTOMER)
    named = df.select("customer_name", F.xxhash64("customer_name", "customer_email").alias("key")).join(found, "key").distinct()
    assert {r.customer_name for r in named.collect()} == {"address", "birthday"}


def test_most_frequent_ties_and_nulls(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, "a"), (1, None), (1, None), (1, None),
            (2, None), (3, "Z"), (3, "a")]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.top for r in most_frequent(df, ["g"], "v", "top").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        c = Counter(v for gg, v in rows if gg == g and v is not None)
        if c:
            best = max(c.values())
            want[g] = min(v for v, n in c.items() if n == best)
    assert got == want == {1: "a", 3: "Z"}


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("m", i, i % 3) for i in range(10)], "g string, id int, v int")
    got = [(r.ranking, r.id) for r in top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 4)
           .orderBy("ranking").collect()]
    assert got == [(1, 2), (2, 5), (3, 8), (4, 1)]


def test_null_checks(spark):
    df = spark.createDataFrame([(1, "x", None), (None, "", "z"), (3, None, None), (4, "y", "w")],
                               "a int, b string, c string")
    assert sorted(r.a or 0 for r in null_rows(df, ["a", "b"]).collect()) == [0, 3]
    assert sorted(r.a for r in complete_rows(df, ["a", "b"]).collect()) == [1, 4]
    names = [r.n for r in df.select(null_column_names(["a", "b", "c"]).alias("n")).orderBy("a").collect()]
    assert sorted(names, key=len) == sorted([["a"], ["c"], ["b", "c"], []], key=len)
    counts = {r.column_name: r.null_rows for r in null_counts(df, ["a", "b", "c"]).collect()}
    assert counts == {"a": 1, "b": 1, "c": 2}
    assert duplicate_keys(df.union(df.limit(1)), ["a"]).count() == 1


def test_fee_mean_and_key_text(spark):
    df = spark.createDataFrame([(Decimal("30.05"), 2, dt.date(2024, 1, 5)), (Decimal("25.00"), 2, dt.date(2024, 2, 1))],
                               "m decimal(15,2), n bigint, d date")
    rows = df.select(platform_fee("m").alias("fee"), mean_price("m", "n").alias("mean"),
                     key_text([("m", "decimal"), ("d", "date")]).alias("k")).collect()
    assert [(r.fee, r.mean, r.k) for r in rows] == [
        (3, Decimal("15.03"), "30.05 | 2024-01-05"), (3, Decimal("12.50"), "25.00 | 2024-02-01")]


def test_upsert_type1(spark):
    # Made-up products for the test.
    ts_old = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    ts_new = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [(7, "Mug", "m", Decimal("1.00"), "UNSORTED", ts_old), (9, "Cup", "c", Decimal("2.00"), "ceramics", ts_old)],
        "product_id bigint, product_name string, product_description string, product_price decimal(15,2), "
        "product_type string, load_dttm timestamp").select(*PRODUCT.columns)
    batch = spark.createDataFrame(
        [("Mug", "m", Decimal("1.00"), "ceramics"), ("Mug", "m", Decimal("1.50"), None)],
        "product_name string, product_description string, product_price decimal(15,2), product_type string")
    out = {(r.product_name, r.product_price): r for r in upsert(stored, batch, PRODUCT, ts_new).collect()}
    assert out[("Mug", Decimal("1.00"))].product_id == 7
    assert out[("Mug", Decimal("1.00"))].product_type == "ceramics"
    assert out[("Cup", Decimal("2.00"))].product_type == "ceramics"
    assert out[("Mug", Decimal("1.50"))].product_id == 10
    assert out[("Mug", Decimal("1.50"))].product_type is None
    assert len(out) == 3


def test_conflicts_are_sought_among_suspect_keys_only(spark, odd):
    rows = audit.loadable_rows(read_sources(spark, odd))
    found = audit.key_conflicts(rows)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 4
    want = sum(conflicting_keys(batch_members(rows, s), s).count() for s in (*DIMENSIONS, audit.ORDER_BATCH))
    assert found.count() == want > 0


def test_joins_hash_the_smaller_side_instead_of_sorting_the_orders_of_a_large_customer(spark):
    def table(name, n):
        return spark.range(n).select(*[F.least(F.col("id"), F.lit(9)).alias(f.name) if f.name == "customer_id"
                                       else F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name]])

    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bound_tasks(spark)
        joined = conform_external(table("ext_products_orders", 500), table("ext_customers", 10))
        assert len(joined.collect()) == 500
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
