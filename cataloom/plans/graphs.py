"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from cataloom.plans.reshape import create_literal_table
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import release_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node connected to another by the edges ``a, b``.

    A component is identified by one of its nodes. Each iteration contracts the graph by mapping
    every node to the lowest-hash node among itself and its neighbors. Reseeding the hash on each
    iteration shrinks any graph, even a long chain, by a constant fraction, so the number of
    iterations is logarithmic and the total work is linear.
    """
    mappings = []
    graph = _build_simple_graph(edges)
    for seed in count():
        if graph.isEmpty():
            break
        min_hash_node = f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS offer"
        mapping = stage(
            graph.selectExpr("explode(array(a, b)) AS node", min_hash_node)
            .groupBy("node")
            .agg(
                expr(f"min(struct(xxhash64({seed}, offer), offer)).offer AS component")
            )
        )
        mappings.append(mapping)
        previous_graph = graph
        graph = _build_simple_graph(
            _relabel_nodes(_relabel_nodes(graph, "a", mapping), "b", mapping)
        )
        release_staged(previous_graph)
    release_staged(graph)

    if not mappings:
        node_type = edges.schema["a"].dataType.simpleString()
        return create_literal_table(
            edges.sparkSession, [], f"node {node_type}, component {node_type}"
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _build_simple_graph(edges: DataFrame) -> DataFrame:
    undirected = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(undirected.distinct())


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    labels = mapping.selectExpr(f"node AS {column}", "component AS label")
    relabelled = skew_join(df, labels, column, "left")
    return relabelled.withColumn(column, coalesce("label", column)).drop("label")
