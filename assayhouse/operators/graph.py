"""Graph reachability, components and depth using iterative joins. All run to convergence, with no depth limit."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.joins import salted_join, union_all
from assayhouse.storage.scratch import materialize

_SHALLOW_HOPS = 3
_SHORTCUTS_PER_LINK = 16


def shortest_hops(edges: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Return the minimum ``hops`` from each of the ``origins`` (origin) to every ``node`` reachable over ``edges``.

    ``edges`` has the columns origin and node. ``origins`` defaults to all nodes. A node on a cycle reaches itself.

    The search starts at the origins, and each iteration materializes only new pairs. Deep searches use path doubling
    to build shortcuts of twice the length, but only while their number stays proportional to the edge count.
    """
    shortcuts = materialize(
        edges.select("origin", "node").distinct().withColumn("hops", F.lit(1))
    )
    budget = _JoinBudget(shortcuts)
    path_dfs, search_depth, stride = [shortcuts], 1, 1
    if origins is not None:
        path_dfs = [
            materialize(
                salted_join(
                    shortcuts,
                    origins,
                    ["origin"],
                    "left_semi",
                    spread_by=["node"],
                    salts=1,
                )
            )
        ]
    while True:
        if origins is None:
            # Reuse the paths found so far as shortcuts.
            if budget.allows(
                path_dfs[-1].filter(F.col("hops") == search_depth), union_all(path_dfs)
            ):
                shortcuts = union_all(path_dfs)
                stride = search_depth
        elif search_depth >= _SHALLOW_HOPS and budget.allows(
            shortcuts.filter(F.col("hops") == stride), shortcuts
        ):
            shortcuts = shortcuts.union(_find_new_paths([shortcuts], stride, shortcuts))
            stride = 2 * stride
        path_dfs.append(_find_new_paths(path_dfs, search_depth, shortcuts))
        search_depth += stride
        if path_dfs[-1].filter(F.col("hops") == search_depth).isEmpty():
            return union_all(path_dfs)


def strong_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` on a cycle with the smallest node of its strongly connected ``component``.

    ``edges`` (origin, node) should be materialized. A component's smallest node has an edge to a larger node and
    an edge from a larger node, so the search starts only from such nodes.
    """
    origin, node = F.col("origin"), F.col("node")
    reversed_edges = edges.select(node.alias("origin"), origin.alias("node"))
    with_larger_successor, with_larger_predecessor = (
        df.filter(origin < node).select("origin") for df in (edges, reversed_edges)
    )
    forward_reachable = shortest_hops(
        edges, with_larger_successor.intersect(with_larger_predecessor)
    ).drop("hops")
    backward_reachable = shortest_hops(
        reversed_edges, forward_reachable.filter(origin == node)
    ).drop("hops")
    return (
        forward_reachable.intersect(backward_reachable)
        .groupBy("node")
        .agg(F.min(origin).alias("component"))
    )


def compute_depths(edges: DataFrame) -> DataFrame:
    """Return the ``depth`` (longest path length) of every non-root ``node`` in the DAG ``edges`` (origin, node)."""
    shortcuts = materialize(edges.select("origin", "node").distinct())
    budget, stride = _JoinBudget(shortcuts), 1
    # Depths are exact up to the current search depth; deeper nodes are capped at that value.
    depths = shortcuts.select("node").distinct().withColumn("depth", F.lit(1))
    search_depth = 1
    while True:
        next_depths = depths.select(
            F.col("node").alias("origin"), (F.col("depth") + stride).alias("depth")
        )
        propagated = salted_join(
            shortcuts, next_depths, ["origin"], spread_by=["node"], salts=1
        ).drop("origin")
        depths = materialize(
            depths.union(propagated).groupBy("node").agg(F.max("depth").alias("depth"))
        )
        search_depth += stride
        if depths.filter(F.col("depth") == search_depth).isEmpty():
            return depths
        if budget.allows(shortcuts, shortcuts):
            shortcuts = materialize(_extend_paths(shortcuts, shortcuts).distinct())
            stride = 2 * stride


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label every ``node`` connected to another by ``pairs`` (a, b) with the smallest node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and long chains shrink geometrically.
    """
    oriented_edges = pairs.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = materialize(oriented_edges.distinct())
    while not _forms_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.select(
        F.explode(F.array("node", "parent")).alias("node"),
        F.col("parent").alias("component"),
    )
    return members.distinct()


class _JoinBudget:
    """Allows path doubling until a join's output would far exceed the edge count, as it can at high-degree nodes."""

    def __init__(self, edges: DataFrame):
        self._links, self._spent = edges, False

    def allows(self, paths: DataFrame, extensions: DataFrame) -> bool:
        if not self._spent:
            incoming = paths.select(
                F.col("node").alias("via"), F.lit(True).alias("arrives")
            )
            outgoing = extensions.select(
                F.col("origin").alias("via"), F.lit(False).alias("arrives")
            )
            rows_per_key = F.count_if("arrives").cast("double") * F.count_if(
                ~F.col("arrives")
            )
            join_size = (
                incoming.union(outgoing)
                .groupBy("via")
                .agg(rows_per_key.alias("paths"))
                .agg(F.sum("paths"))
                .first()[0]
            )
            self._spent = (join_size or 0) > self._most_rows
        return not self._spent

    @cached_property
    def _most_rows(self) -> int:
        return _SHORTCUTS_PER_LINK * self._links.count()


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    incoming = paths.select("origin", F.col("node").alias("via"))
    outgoing = extensions.withColumnRenamed("origin", "via")
    return salted_join(incoming, outgoing, ["via"], spread_by=["origin"], salts=1).drop(
        "via"
    )


def _find_new_paths(
    path_dfs: list[DataFrame], length: int, shortcuts: DataFrame
) -> DataFrame:
    """Extend the frontier (the longest paths, in the last DataFrame). Every longer shortest path starts with one."""
    extended = _extend_paths(
        path_dfs[-1].filter(F.col("hops") == length), shortcuts
    ).withColumn("hops", F.col("hops") + length)
    shortest = (
        union_all([extended, *path_dfs])
        .groupBy("origin", "node")
        .agg(F.min("hops").alias("hops"))
    )
    return materialize(shortest.filter(F.col("hops") > length))


def _forms_stars(edges: DataFrame) -> bool:
    """Return whether the graph is a star forest, meaning no node with a parent has any other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "node")
    )
    is_non_leaf_child = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _lowest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach every node to its parent's lowest parent, if there is one."""
    grandparents = _lowest_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(
        edges, grandparents, ["parent"], "left", spread_by=["node"], salts=1
    )
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and its other parents to its lowest parent."""
    joined = salted_join(
        edges, _lowest_parents(edges), ["node"], spread_by=["parent"], salts=1
    )
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("parent")).distinct()
