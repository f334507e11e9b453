"""Versioned tables: parts that stay as they are, tables that change together, and checks before writing."""

import datetime as dt
import glob
import os

import pytest
from compare import normalise, spark_rows
from jobs import job
from pyspark.sql import functions as F

from loomstar.operators.merge import upsert
from loomstar.operators.quality import QualityError
from loomstar.plans import report, warehouse
from loomstar.schemas import DIMENSIONS, FACT
from loomstar.session import new_work_dir
from loomstar.sources import read_warehouse
from loomstar.sources.store import STAGED, TableStore


def files(folder: str) -> dict[str, int]:
    found = glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True)
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_merge_writes_only_the_months_of_the_batch(spark, odd):
    store = warehouse.open_store(spark, new_work_dir(spark, "test"), odd)
    warehouse.split_fact(store)
    before, old = store.current_paths()["f_order"], store.read("f_order").collect()
    assert normalise(old) == normalise(spark_rows(read_warehouse(spark, odd)["f_order"]))
    kept_files = files(f"{store.root}/f_order")
    load = warehouse.load_rows(store, warehouse.next_night_rows(spark, odd), warehouse.NEXT_BATCH_TS)
    after = store.current_paths()["f_order"]
    assert kept_files and kept_files.items() <= files(f"{store.root}/f_order").items()
    assert {m for m in after if after[m] != before.get(m)} == set(load.months) and len(load.months) < len(after)
    # The same as merging into the whole fact at once.
    fact, rows = store.read("f_order"), warehouse.next_night_rows(spark, odd)
    resolved = warehouse.resolve_fact_keys(warehouse.complete_rows(rows, warehouse.REQUIRED_COLUMNS), warehouse.current_warehouse(store))
    whole = upsert(spark.createDataFrame(old, fact.schema), warehouse.fact_members(resolved), FACT, warehouse.NEXT_BATCH_TS)
    columns = [c for c in fact.columns if c != "order_id"]
    assert normalise(spark_rows(fact.select(*columns))) == normalise(spark_rows(whole.select(*columns)))
    assert fact.select("order_id").distinct().count() == fact.count() == sum(w.rows for w in after.values())


def test_monthly_figures_add_up(spark, odd):
    rows = job("fact_partitioned_merge")(spark, odd).collect()
    assert len({r.report_period for r in rows}) == len(rows)
    assert all(r.rows_after == r.rows_before + r.inserted and r.rewritten == (r.matched + r.inserted > 0)
               and r.changed <= r.rows_before for r in rows)
    assert any(r.rewritten for r in rows) and not all(r.rewritten for r in rows)


def test_history_lists_committed_loads_only(spark, odd):
    # The first batch of these tables gives orders conflicting values and is refused.
    history = job("load_history")(spark, odd).collect()
    assert [r.batch_dttm.replace(tzinfo=None) for r in history] == [dt.datetime(2027, 1, 6, 10)]
    assert history[0].order_rows > 0 and history[0].quarantined_rows > 0


def test_tables_are_replaced_emptied_and_split(spark):
    store = TableStore(spark, new_work_dir(spark, "test"), schemas={"t": spark.createDataFrame([], "id long, m string").schema})
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, m string")
    store.commit(1, {"t": store.write("t", rows, 1, "id")})
    assert store.current_paths()["t"][None][1:] == (3, 3)
    store.commit(2, {"t": store.write_parts("t", rows, 2, F.col("m"), "id")}, replaced=("t",))
    store.commit(3, {"t": store.write_parts("t", rows.filter("m = 'b'").withColumn("id", F.col("id") + 6), 3, F.col("m"), "id")})
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 9]
    assert [r.id for r in store.read("t", ["b"]).collect()] == [9]
    store.commit(4, {"t": {}}, replaced=("t",))
    assert store.read("t").columns == ["id", "m"] and store.read("t").count() == 0


def test_report_scans_each_table_once(spark, odd, capsys):
    for grain in report.GRAINS:
        report.customer_report(read_warehouse(spark, odd), grain).explain()
        plan = capsys.readouterr().out
        assert plan.count("f_order.parquet") == 1


def test_load_counts_repeated_rows_once_and_clears_what_it_staged(spark, odd):
    rows = warehouse.next_night_rows(spark, odd)
    figures = []
    for batch in (rows.distinct(), rows.union(rows)):
        store = warehouse.open_store(spark, new_work_dir(spark, "test"), odd)
        figures.append(warehouse.load_rows(store, batch, warehouse.NEXT_BATCH_TS))
        assert STAGED not in store.folders.made.values()
    assert figures[0] is not None and figures[0] == figures[1]


def test_orders_get_their_ids_without_moving_business_keys(spark, odd, monkeypatch):
    rows = warehouse.complete_rows(warehouse.next_night_rows(spark, odd), warehouse.REQUIRED_COLUMNS)
    dims = warehouse.merged_dimensions(rows, warehouse.read_warehouse(spark, odd), warehouse.NEXT_BATCH_TS)
    ids = warehouse.with_surrogate_ids(rows, dims)
    assert set(ids.columns) == {*FACT.business_key, *FACT.tracked}
    plain = rows
    for spec in DIMENSIONS:
        plain = plain.drop(spec.id_column).join(dims[spec.table].select(spec.id_column, *spec.business_key), list(spec.business_key))
    want = normalise(spark_rows(plain.select(*ids.columns)))
    assert want and normalise(spark_rows(ids)) == want
    # As if two members had the same hash.
    monkeypatch.setattr(warehouse, "hashes_collide", lambda table, spec: True)
    assert normalise(spark_rows(warehouse.with_surrogate_ids(rows, dims))) == want
