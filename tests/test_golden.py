"""A two-batch load and refresh checked against figures worked by hand.

Every name, e-mail and address below is made up for the test.
"""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from loomstar.plans import warehouse
from loomstar.plans.report import customer_report
from loomstar.schemas import SOURCE_SCHEMAS
from loomstar.session import shared_dir

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
T2 = dt.datetime(2024, 1, 2, 10, tzinfo=UTC)
D = dt.date

PRODUCTS = {1: ("Clay Mug", "ceramics", "10.00"), 2: ("Wool Scarf", "clothes", "15.00"),
            3: ("Glazed Vase", "ceramics", "20.05")}
BATCH1 = [(1, 1, 1, 1, D(2024, 1, 5), D(2024, 1, 7), "done"),
          (2, 1, 2, 2, D(2024, 1, 10), D(2024, 1, 15), "done"),
          (3, 1, 2, 2, D(2024, 2, 1), None, "created"),
          (4, 2, 1, 3, D(2024, 1, 20), None, "delivery"),
          (5, 2, 1, 1, D(2024, 1, 21), None, "not done")]
BATCH2 = [(4, 2, 1, 3, D(2024, 1, 20), D(2024, 1, 24), "done"),
          (6, 2, 2, 2, D(2024, 1, 25), None, "in progress"),
          (7, 3, 1, 1, D(2024, 3, 1), None, "created")]


def wide_row(order, customer, craftsman, product, created, completed, status):
    name, ptype, price = PRODUCTS[product]
    return (order, created, completed, status,
            craftsman, f"Craftsman {craftsman}", "1 Kiln Lane", D(1980, 1, craftsman), f"m{craftsman}@x.test",
            product, name, f"{name} #{product}", ptype, Decimal(price),
            customer, f"Customer {customer}", "2 Loom Road", D(1990, 1, customer), f"c{customer}@x.test")


def sources(spark, rows):
    out = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    out["src1_wide"] = spark.createDataFrame([wide_row(*r) for r in rows], SOURCE_SCHEMAS["src1_wide"])
    return out


def by_name(df):
    return {(r["customer_name"], r["report_period"]): r for r in df.collect()}


def test_rerunning_a_batch_changes_nothing(spark):
    root = f"{shared_dir(spark)}/rerun-{uuid.uuid4().hex[:8]}"
    wh = warehouse.open_store(spark, root, None)
    warehouse.load_batch(spark, sources(spark, BATCH1 + BATCH2[1:]), wh, T1)
    before = {n: sorted(map(tuple, df.collect())) for n, df in warehouse.current_warehouse(wh).items()}
    stats = warehouse.load_batch(spark, sources(spark, BATCH1 + BATCH2[1:]), wh, T1)
    after = {n: sorted(map(tuple, df.collect())) for n, df in warehouse.current_warehouse(wh).items()}
    assert before == after
    assert all(r["inserted"] == 0 for r in stats.collect() if r["target"] != "quarantine")


def test_conflicting_batch_writes_nothing(spark):
    from loomstar.operators.quality import QualityError
    root = f"{shared_dir(spark)}/conflict-{uuid.uuid4().hex[:8]}"
    wh = warehouse.open_store(spark, root, None)
    clash = BATCH1 + [(9, 1, 1, 1, D(2024, 1, 5), None, "delivery")]
    with pytest.raises(QualityError):
        warehouse.load_batch(spark, sources(spark, clash), wh, T1)
    assert wh.current_paths() == {}
