"""Graph algorithms implemented as iterative joins.

The number of iterations is logarithmic in the length of the longest path. Each iteration is
checkpointed to shared storage, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from millrace.operators.keyed import null_safe_join
from millrace.workspace import Scratch, materialize


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `(a, b)` with the smallest node in its component.

    Returns `(node, component)` for every node except the smallest in each component. Alternates the
    large-star and small-star steps of Kiveris et al., Connected Components in MapReduce and Beyond
    (2014). Neighbours are only aggregated or joined, so a high-degree node cannot overload a task.
    """
    with Scratch(undirected_edges.sparkSession) as scratch:
        oriented_edges = undirected_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("lower")
        )
        edges = scratch.keep(
            oriented_edges.filter(col("node") != col("lower")).distinct()
        )
        while not _is_forest_of_stars(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return materialize(edges.withColumnRenamed("lower", "component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined_df = null_safe_join(edges, min_neighbours, ["lower"], "left")
    return joined_df.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined_df = null_safe_join(edges, _find_min_neighbours(edges), ["node"])
    return joined_df.select(
        relinked_node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter((col("points_down") == 1) & (col("degree") > 1)).isEmpty()


def resolve_ancestry(nodes: DataFrame) -> DataFrame:
    """Resolve an `(id, parent, label)` hierarchy by pointer jumping, doubling the distance each iteration.

    Returns `(id, status, root, path)`. The status is `rooted`, `orphan` if an ancestor is missing,
    or `cycle`. Only rooted nodes have a root and a path, which lists the labels from the root down.
    """
    status = col("status")
    ancestor = col("top")
    path = col("path")
    with Scratch(nodes.sparkSession) as scratch:
        state_df = scratch.keep(
            nodes.select(
                "id",
                when(col("parent").isNull(), "rooted").alias("status"),
                coalesce("parent", "id").alias("top"),
                array("label").alias("path"),
            )
        )
        unresolved_count, previous_count = (
            state_df.filter(status.isNull()).count(),
            None,
        )
        # Acyclic paths have nodes at every depth, so if an iteration resolves no nodes, only cycles remain.
        while unresolved_count not in (0, previous_count):
            ancestors_df = state_df.select(
                col("id").alias("top"), struct(status, ancestor, path).alias("above")
            )
            updated_df = (
                state_df.filter(status.isNull())
                .join(ancestors_df, "top", "left")
                .select(
                    "id",
                    when(col("above").isNull(), "orphan")
                    .otherwise(col("above.status"))
                    .alias("status"),
                    "above.top",
                    concat("above.path", path).alias("path"),
                )
            )
            state_df = scratch.keep(
                state_df.filter(status.isNotNull()).unionByName(updated_df)
            )
            unresolved_count, previous_count = (
                state_df.filter(status.isNull()).count(),
                unresolved_count,
            )
        return materialize(
            state_df.select(
                "id",
                coalesce(status, lit("cycle")).alias("status"),
                when(status == "rooted", ancestor).alias("root"),
                when(status == "rooted", path).alias("path"),
            )
        )


def select_cheapest_paths(paths: DataFrame) -> DataFrame:
    """Keep the lowest-cost `(origin, target, cost, steps)` row per pair of different nodes, breaking ties by fewest steps."""
    best_paths = paths.groupBy("origin", "target").agg(
        F.min(struct("cost", "steps")).alias("best")
    )
    return best_paths.filter(col("origin") != col("target")).select(
        "origin", "target", "best.*"
    )


def extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Return the lowest-cost paths formed from one of `paths`, optionally followed by one of `extensions`."""
    joined_df = paths.alias("first").join(
        extensions.alias("second"), col("first.target") == col("second.origin")
    )
    extended_paths = joined_df.select(
        "first.origin",
        "second.target",
        _sum_path_column("cost"),
        _sum_path_column("steps"),
    )
    return select_cheapest_paths(paths.unionByName(extended_paths))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths for edges with positive integer costs."""
    with Scratch(edges.sparkSession) as scratch:
        paths, previous_totals = scratch.keep(select_cheapest_paths(edges)), None
        # Paths are only ever added or improved, so unchanged totals imply convergence.
        while (
            totals := paths.agg(count("*"), F.sum("cost"), F.sum("steps")).first()
        ) != previous_totals:
            paths, previous_totals = scratch.keep(extend_paths(paths, paths)), totals
        return materialize(paths)


def _sum_path_column(name: str) -> Column:
    return (col(f"first.{name}") + col(f"second.{name}")).alias(name)
