"""Connected components for graphs of any size, using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star around its smallest node (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The edge count never increases, and a path of n nodes converges
in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.hot_keys import with_group_totals
from sheetmill.runtime import ScratchSpace, checkpoint_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components from ``a, b`` edges, returning ``node, root`` for every non-root node.

    The ``root`` is the smallest node in its component. Nodes may have any orderable type. Self-loops, duplicate edges
    and edges with a null endpoint are ignored.
    """
    node, root, neighbour, min_neighbour = map(
        F.col, ["node", "root", "neighbour", "smallest"]
    )
    current_edges_df = edges_df.filter(F.col("a") != F.col("b"))
    current_edges_df = current_edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with ScratchSpace(edges_df.sparkSession) as scratch:
        while True:
            current_edges_df = scratch.save(current_edges_df.distinct())
            bidirectional_df = current_edges_df.select(
                F.stack(F.lit(2), node, root, root, node).alias("node", "neighbour")
            )
            node_stats_df = bidirectional_df.groupBy(node).agg(
                F.count("*").alias("degree"), F.min(neighbour).alias("smallest")
            )
            if (
                node_stats_df.filter(
                    (F.col("degree") > 1) & (min_neighbour < node)
                ).count()
                == 0
            ):
                return checkpoint_df(current_edges_df)
            # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
            current_edges_df = (
                with_group_totals(
                    bidirectional_df,
                    ["node"],
                    [F.min(neighbour).alias("smallest")],
                    neighbour,
                )
                .filter(neighbour > node)
                .select(
                    neighbour.alias("node"), F.least(node, min_neighbour).alias("root")
                )
            )
            # Small-star: connect each node and its smaller neighbours to their minimum.
            current_edges_df = with_group_totals(
                current_edges_df, ["node"], [F.min(root).alias("smallest")], root
            ).select(
                F.when(root == min_neighbour, node).otherwise(root).alias("node"),
                min_neighbour.alias("root"),
            )


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component_id`` column to ``node, first_id`` rows: the minimum ``first_id`` in the node's component."""
    node_roots_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    return with_group_totals(
        node_roots_df, ["root"], [F.min("first_id").alias("component_id")], "node"
    ).drop("root")
