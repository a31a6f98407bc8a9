import pytest

from table_checks import ODD, SF_SMALL, sql_rows
ROOTS = pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])


def _edges(root):
    return sql_rows(root, "SELECT child_id, parent_id FROM ci_relations")


def test_components_on_made_up_chain_and_cycle(spark):
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("y", "x"), ("z", "z")],
                                  "child_id string, parent_id string")
    from opsflow.operators.graph import component_sizes, connected_components, reachable

    comps = connected_components(edges, "child_id", "parent_id",
                                 vertices=edges.select("child_id").union(edges.select("parent_id")))
    got = {r.node_id: (r.component, r.size) for r in component_sizes(comps).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2),
                   "z": ("z", 1)}
    starts = spark.createDataFrame([("d",), ("x",)], "id string")
    reach = {(r.start, r.node, r.hops) for r in reachable(starts, edges, "child_id", "parent_id").collect()}
    assert reach == {("d", "c", 1), ("d", "b", 2), ("d", "a", 3), ("x", "y", 1), ("x", "x", 2)}


def test_components_by_contraction_alone(spark, monkeypatch):
    """A path of 300 vertices, a star and a pair, without the shortcut for few edges."""
    from opsflow.operators import graph

    monkeypatch.setattr(graph, "SMALL_REST", 0)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(50)] + [(2000, 2001), (3000, 3000), (None, 1)]
    found = graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    expected = {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(51)} | {2000: 2000, 2001: 2000, 3000: 3000}
    assert {r.node_id: r.component for r in found} == expected
