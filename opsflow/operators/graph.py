"""Graph operators on edge DataFrames: connected components and reachability with hop counts.

Both are loops of DataFrame joins and aggregations that end by themselves, when nothing is left to do. Every
round's result is written once as a table in the shared folder, which cuts the lineage: a lost executor costs
one round. Tables that are joined on a vertex with very many edges are read from such files, so both sides of
the join come from a shuffle and Spark can split the hot vertex over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.session import materialize, run_dir

# Edges that one task joins up at once, instead of further rounds over the cluster.
SMALL_REST = 20_000


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, distinct, without self loops or NULL ends."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where(F.col("a") != F.col("b")).distinct()


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A common root for all vertices that the edges (a, b) join."""
    roots: dict = {}

    def root(node):
        while roots.setdefault(node, node) != node:
            roots[node] = node = roots[roots[node]]
        return node

    kind = None
    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            roots[root(a)] = root(b)
    if roots:
        yield pa.RecordBatch.from_arrays([pa.array(list(roots), kind), pa.array([root(n) for n in list(roots)], kind)], ["node", "root"])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         vertices: DataFrame | None = None) -> DataFrame:
    """``(node_id, component)``: the smallest node id reachable from each node.

    The graph is contracted round by round: every vertex moves to the one in its neighbourhood, itself included,
    whose hash of the round is smallest, and edges are drawn anew between the places moved to. About half of the vertices
    vanish each time, however long the paths are. The last few edges are joined up in one task. Then the moves are
    followed from the last round back to the first.
    """
    left = materialize(undirected(edges, src, dst), "components-edges")
    moves = []
    while left.limit(SMALL_REST + 1).count() > SMALL_REST:
        order = [F.struct(F.xxhash64(F.lit(len(moves)), end).alias("rank"), F.col(end).alias("to")) for end in ("a", "b")]
        moves.append(materialize(
            left.groupBy("a").agg(F.min(order[1]).alias("best")).select(
                F.col("a").alias("node"), F.least("best", order[0])["to"].alias("root")), "components-moves"))
        from_, to = (moves[-1].select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b"))
        drawn = left.join(from_, "a").join(to, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        left = materialize(drawn.where("a != b").distinct(), "components-edges")
    kind = left.schema["a"].dataType.simpleString()
    moves.append(materialize(left.repartition(1).mapInArrow(_joined_up, f"node {kind}, root {kind}"), "components-moves"))
    roots = moves.pop()
    while moves:
        last = roots.select(F.col("node").alias("root"), F.col("root").alias("end"))
        roots = materialize(moves.pop().join(last, "root", "left").select(
            "node", F.coalesce("end", "root").alias("root")), "components-roots")
    smallest = materialize(roots.groupBy("root").agg(F.min("node").alias("component")), "components-names")
    found = roots.join(smallest, "root").select(F.col("node").alias("node_id"), "component")
    if vertices is None:
        vertices = edges.select(F.col(src).alias("node_id")).unionByName(edges.select(F.col(dst).alias("node_id")))
    single = vertices.select(F.col(vertices.columns[0]).alias("node_id")).where("node_id IS NOT NULL").distinct().join(
        found.select("node_id"), "node_id", "left_anti")
    return found.unionByName(single.select("node_id", F.col("node_id").alias("component")))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component (aggregate, then join back)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node_id", "component", "size")


def reachable(starts: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(start, node, hops)``: every node reachable from each start by one or more edges, shortest hops.

    Breadth-first by rounds: the frontier of new (start, node) pairs is
    extended by one edge and pairs already seen are removed with an
    anti-join, so cycles end and each pair keeps its first (shortest) hop.
    Each round's new pairs are written once as one partition of a table.
    """
    spark = edges.sparkSession
    e = materialize(edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).where(
        F.col("_from").isNotNull() & F.col("_to").isNotNull()).distinct(), "reach-edges")
    s = starts.select(F.col(starts.columns[0]).alias("start")).distinct()
    table = run_dir(spark, "reach-pairs")
    first = s.join(e, s["start"] == e["_from"]).select("start", F.col("_to").alias("node")).distinct()
    first.write.parquet(f"{table}/hops=1")
    frontier = spark.read.parquet(f"{table}/hops=1")
    hop = 1
    while not frontier.isEmpty():
        hop += 1
        seen = spark.read.parquet(table).select("start", "node")
        step = frontier.join(e, frontier["node"] == e["_from"]).select("start", F.col("_to").alias("node")).distinct()
        step.join(seen, ["start", "node"], "left_anti").write.parquet(f"{table}/hops={hop}")
        frontier = spark.read.parquet(f"{table}/hops={hop}")
    return spark.read.parquet(table).select("start", "node", F.col("hops").cast("int").alias("hops"))
