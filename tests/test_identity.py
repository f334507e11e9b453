"""Person grouping equals a brute-force union-find over the same records."""

import datetime as dt

from loomstar.plans.identity import customer_identity_resolution_job, customer_records, resolve_persons


def _norm(s):
    return " ".join(s.split()).lower()


def brute_force(rows):
    """Union-find over records linked by equal e-mail or equal name plus a real birthday."""
    records = sorted({(n, e) for n, e, _ in rows})
    parent = {r: r for r in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {}
    for n, e, b in rows:
        ks = ["e:" + _norm(e)]
        if b is not None and b != dt.date(1900, 1, 1):
            ks.append(f"n:{_norm(n)}|{b.isoformat()}")
        for k in ks:
            if k in keys:
                parent[find((n, e))] = find(keys[k])
            else:
                keys[k] = (n, e)
    groups = {}
    for r in records:
        groups.setdefault(find(r), []).append(r)
    out = {}
    for members in groups.values():
        key = min(_norm(e) for _, e in members)
        for m in members:
            out[m] = key
    return out


def test_small_graph_with_chains(spark):
    # Made-up people for the test: a chain linked through e-mail then name+birthday,
    # a placeholder birthday that must not link, and a NULL birthday.
    b = dt.date(1990, 5, 1)
    rows = [
        ("Ann Lee", "ann@x.test", b), ("ANN  LEE", " Ann@X.test ", None),
        ("ann lee", "a.lee@y.test", b), ("A Lee", "a.lee@y.test", None),
        ("Bob Roe", "bob@x.test", dt.date(1900, 1, 1)), ("bob roe", "roe@z.test", dt.date(1900, 1, 1)),
        ("Cy", "cy@x.test", None),
    ]
    schema = "customer_name string, customer_email string, customer_birthday date"
    df = spark.createDataFrame(rows, schema)
    got = {(r[0], r[1]): r[2] for r in resolve_persons(customer_records(df, df.limit(0))).collect()}
    assert got == brute_force(rows)
    assert got[("A Lee", "a.lee@y.test")] == "a.lee@y.test"
    assert got[("bob roe", "roe@z.test")] == "roe@z.test"


def test_matches_brute_force_on_tables(spark, odd):
    from loomstar.plans.audit import loadable_rows
    from loomstar.sources import read_sources, read_warehouse_table
    records = customer_records(read_warehouse_table(spark, odd, "d_customer"),
                               loadable_rows(read_sources(spark, odd)))
    rows = [tuple(r) for r in records.collect()]
    got = {(r[0], r[1]): r[2] for r in customer_identity_resolution_job(spark, odd).collect()}
    assert got == brute_force(rows)
