"""Uniting customers that are stored twice, and removing replaced versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from compare import normalise, spark_rows
from jobs import job

from loomstar.plans import maintenance, warehouse
from loomstar.schemas import WAREHOUSE_SCHEMAS
from loomstar.session import new_work_dir
from loomstar.sources.store import Folders

THEN, NOW = dt.datetime(2026, 1, 1), dt.datetime(2027, 1, 6)
DAY = dt.date(2026, 5, 5)


@pytest.fixture
def store(spark):
    """Made-up customers of whom Ann is stored three times, and their orders in two months."""
    store = warehouse.open_store(spark, new_work_dir(spark, "test"), None)
    customers = [(1, "Ann", "old", DAY, "ann@x.test", THEN), (2, "ANN", "new", DAY, " Ann@X.test ", NOW),
                 (3, "Ann B", None, None, "ANN@x.test", THEN), (4, "Bob", "b", DAY, "Bob@x.test", THEN),
                 (5, "Cy", "c", DAY, None, THEN), (6, "Di", "d", DAY, None, THEN), (7, "Ed", "e", DAY, " ", THEN), (8, "Flo", "f", DAY, "", THEN)]
    june = dt.date(2026, 6, 1)
    orders = [(10, 1, 1, 1, DAY, None, "created", THEN), (11, 1, 1, 2, DAY, DAY, "done", NOW), (12, 2, 1, 3, DAY, None, "created", THEN),
              (13, 1, 1, 4, DAY, None, "created", THEN), (14, 1, 1, 4, june, None, "created", THEN), (15, None, 1, 3, DAY, None, "created", THEN),
              (16, None, 1, 2, DAY, None, "created", THEN), (17, 3, 1, 1, DAY, None, "created", THEN)]
    tables = {"d_customer": customers, "f_order": orders}
    frames = {name: spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name]) for name, rows in tables.items()}
    store.commit(1, {"d_customer": store.write("d_customer", frames["d_customer"], 1, "customer_id"),
                     "f_order": store.write_parts("f_order", frames["f_order"], 1, warehouse.report_period(), "order_id")})
    return store


def test_duplicate_customers_become_one(store):
    before = store.current_paths()["f_order"]
    merged = maintenance.merge_duplicate_customers(store, NOW).collect()
    assert [tuple(r) for r in merged] == [("ann@x.test", 1, 3, 6, 5)]
    customers = {r.customer_id: r for r in store.read("d_customer").collect()}
    assert sorted(customers) == [1, 4, 5, 6, 7, 8]
    assert tuple(customers[1]) == (1, "ANN", "new", DAY, "ann@x.test", NOW)
    assert customers[4].customer_email == "Bob@x.test"
    orders = {r.order_id: (r.customer_id, r.order_status, r.load_dttm) for r in store.read("f_order").collect()}
    assert orders == {11: (1, "done", NOW), 12: (1, "created", NOW), 13: (4, "created", THEN), 14: (4, "created", THEN),
                      15: (1, "created", NOW), 16: (1, "created", NOW), 17: (1, "created", THEN)}
    assert store.current_paths()["f_order"]["2026-06"] == before["2026-06"]
    version = store.last_version()
    assert maintenance.merge_duplicate_customers(store, NOW).count() == 0 and store.last_version() == version


def test_merging_stored_customers_equals_plain_python(spark, sf0001):
    store = warehouse.open_store(spark, new_work_dir(spark, "test"), sf0001)
    warehouse.load_batch(spark, warehouse.read_sources(spark, sf0001), store, warehouse.NIGHTLY_BATCH_TS, on_conflict="skip")
    persons, kept, orders = defaultdict(list), {}, defaultdict(list)
    for r in store.read("d_customer").collect():
        persons[(r.customer_email or "").strip().lower()].append(r.customer_id)
    persons = {email: ids for email, ids in persons.items() if email and len(ids) > 1}
    for ids in persons.values():
        kept.update(dict.fromkeys(ids, min(ids)))
    for r in store.read("f_order").collect():
        if r.customer_id in kept:
            orders[kept[r.customer_id]].append((r.product_id, r.craftsman_id, r.order_created_date))
    want = [(email, min(ids), len(ids), len(orders[min(ids)]), len(set(orders[min(ids)]))) for email, ids in persons.items()]
    got = maintenance.merge_duplicate_customers(store, warehouse.NIGHTLY_BATCH_TS)
    assert want and normalise(want) == normalise(spark_rows(got))
    fact = store.read("f_order")
    assert fact.join(store.read("d_customer"), "customer_id", "left_anti").count() == 0
    assert not {r.customer_id for r in fact.collect()} & {i for i in kept if i != kept[i]}


def test_only_current_rows_stay_stored(spark, sf0001):
    rows = job("remove_superseded_data")(spark, sf0001).collect()
    assert {r.target for r in rows} == {*WAREHOUSE_SCHEMAS, "customer_mart"}
    assert all(r.current_rows == r.stored_rows > 0 for r in rows)


def test_removal_keeps_current_and_foreign_folders(spark, store):
    old = spark_rows(store.read("f_order"))
    failed = store.write("f_order", store.read("f_order"), 9)
    other = warehouse.open_store(spark, store.root, None)
    other.remove_superseded()
    assert store.stored("f_order").count() == 2 * len(old)
    maintenance.merge_duplicate_customers(store, NOW)
    current = spark_rows(store.read("f_order"))
    for _ in range(2):
        store.remove_superseded()
        assert normalise(current) == normalise(spark_rows(store.read("f_order"))) == normalise(spark_rows(store.stored("f_order")))
    assert not os.path.exists(failed.path.removeprefix("file:"))
    with pytest.raises(ValueError):
        Folders(spark).remove(store.root)
