"""Connected components: long chains, single members, repeated memberships, empty input."""

from folioflow.operators.graph import connected_components

EDGES = "node long, group long"


def components(spark, nodes, memberships):
    rows = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(memberships, EDGES)
    ).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chain_of_500_records_is_one_component(spark):
    chain = [(n, n) for n in range(500)] + [(n + 1, n) for n in range(499)]
    assert components(spark, range(500), chain) == {n: 0 for n in range(500)}


def test_lone_nodes_and_repeated_memberships(spark):
    got = components(spark, [1, 2, 3, 4, 5], [(2, 7), (2, 7), (5, 7), (3, 8), (4, 9), (3, 9)])
    assert got == {1: 1, 2: 2, 5: 2, 3: 3, 4: 3}


def test_no_memberships(spark):
    assert components(spark, [1, 2], []) == {1: 1, 2: 2}
    assert components(spark, [], []) == {}
