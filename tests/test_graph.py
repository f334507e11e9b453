"""Connected components over long chains, stars and separate parts."""

from loomstar.operators.graph import connected_components, smallest_label_of_component


def test_long_chain_star_and_loop(spark):
    chain = [(i * 7919 % 100_003, (i + 1) * 7919 % 100_003) for i in range(400)]
    star = [(200_000, 200_001 + i) for i in range(300)]
    links = chain + star + [(300_000, 300_001), (300_001, 300_000), (300_002, 300_002)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: 0 for pair in chain for n in pair} | {200_000 + i: 200_000 for i in range(301)}
    assert got == want | {300_000: 300_000, 300_001: 300_000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_labels_of_nodes_that_share_keys(spark):
    memberships = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z")],
                                        "node string, key string")
    labels = spark.createDataFrame([("a", 3), ("b", 2), ("c", 1), ("d", 0), ("e", 9)], "node string, label int")
    got = {r.node: r.label for r in smallest_label_of_component(memberships, labels, ["node"]).collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": 0, "e": 9}
