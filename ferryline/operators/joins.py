"""Join helpers for skewed keys and for tables of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` so that Spark can split a hot key across multiple tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A ``right_df`` that was just grouped by
    ``keys`` prevents this, so a hash of the keys is added as an extra join key to give each side its
    own shuffle. Spark can still broadcast a side that is small enough.
    """
    key_hash = xxhash64(*keys)
    left_hashed = left_df.withColumn("_digest", key_hash)
    right_hashed = right_df.withColumn("_digest", key_hash)
    return left_hashed.join(right_hashed, ["_digest", *keys], how).drop("_digest")


def find_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``key`` values in ``df`` that also occur in the much larger ``existing_df``.

    Unlike an anti or outer join, this scans only one column of ``existing_df`` and does not shuffle
    it, provided the keys of ``df`` are small enough to broadcast.
    """
    return skew_aware_join(
        existing_df.select(key), df.select(key).distinct(), [key], "left_semi"
    ).distinct()


def exclude_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in the much larger ``existing_df``."""
    return skew_aware_join(
        df, find_existing_keys(df, existing_df, key), [key], "left_anti"
    )
