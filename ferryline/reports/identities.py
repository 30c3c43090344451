"""Identity resolution: find IDs and business keys that refer to the same entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ferryline.functions.addresses import (
    ADDRESS_COLUMNS,
    BY_ID,
    explode_identities,
    null_if_empty,
)
from ferryline.operators.components import connected_components
from ferryline.operators.joins import skew_aware_join
from ferryline.storage.folders import materialize


def cluster_identities(queue: DataFrame) -> DataFrame:
    """Cluster the IDs and business keys that changes link, directly or transitively.

    Each identity gets the minimum ID in its cluster as ``cluster_id``, along with the cluster's ID
    and key counts. Multiple IDs indicate duplicate records, and multiple keys indicate aliases.

    Each key is first mapped to its minimum ID. Only keys with multiple IDs then produce edges, so
    the iterative connected-components step runs on a small fraction of the data.
    """
    links = materialize(
        queue.select(
            "object_type", null_if_empty("target_id").alias("one"), explode_identities()
        ).distinct()
    )
    min_ids = links.groupBy(*ADDRESS_COLUMNS).agg(
        F.min("one").alias("node"), count("one").alias("ids")
    )
    shared_keys = min_ids.filter("ids > 1").withColumnRenamed("node", "other")
    roots = connected_components(
        skew_aware_join(links, shared_keys, ADDRESS_COLUMNS, "inner"), ["object_type"]
    )

    clustered = materialize(
        skew_aware_join(min_ids, roots, ["object_type", "node"]).selectExpr(
            *ADDRESS_COLUMNS, "coalesce(root, node) AS cluster_id"
        )
    )
    cluster_keys = ["object_type", "cluster_id"]
    is_id = col("id_property") == BY_ID
    cluster_sizes = clustered.groupBy(*cluster_keys).agg(
        count_if(is_id).alias("id_count"), count_if(~is_id).alias("key_count")
    )
    return (
        skew_aware_join(clustered, cluster_sizes, cluster_keys)
        .select(*ADDRESS_COLUMNS, "cluster_id", "id_count", "key_count")
        .fillna({"id_count": 0, "key_count": 1})
    )
