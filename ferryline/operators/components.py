"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
converges in few iterations even for long chains, never increases the edge count, and never collects
a node's full adjacency list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ferryline.operators.joins import skew_aware_join
from ferryline.storage.folders import materialize


def connected_components(
    edges_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges_df`` has endpoint columns ``one`` and ``other``. Each ``group_cols`` group is a separate graph.
    """
    oriented_df = edges_df.filter("one != other").selectExpr(
        *group_cols, "greatest(one, other) AS node", "least(one, other) AS root"
    )
    links_df = materialize(oriented_df.distinct())
    while not _is_star_forest(links_df, group_cols):
        links_df = materialize(
            _small_star(_large_star(links_df, group_cols), group_cols)
        )
    return links_df


def _min_neighbours(links_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return links_df.groupBy(*group_cols, "node").agg(F.min("root").alias("least"))


def _large_star(links_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(links_df, group_cols).withColumnRenamed(
        "node", "root"
    )
    joined_df = skew_aware_join(links_df, min_neighbours_df, [*group_cols, "root"])
    return joined_df.selectExpr(
        *group_cols, "node", "coalesce(least, root) AS root"
    ).distinct()


def _small_star(links_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_aware_join(
        links_df, _min_neighbours(links_df, group_cols), [*group_cols, "node"]
    )
    return joined_df.selectExpr(
        *group_cols, "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(links_df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check for convergence: every non-root node has exactly one edge."""
    endpoints_df = links_df.selectExpr(
        *group_cols, "explode(map(node, true, root, false)) AS (end, has_root)"
    )
    convergence_df = endpoints_df.groupBy(*group_cols, "end").agg(
        expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return convergence_df.filter("unsettled").isEmpty()
