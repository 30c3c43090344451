"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    named_struct,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A hash table of this many ids takes about 50 MB.
MAX_BROADCAST_IDS = 1_000_000


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often or where ``func`` references it."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def nested_literal(value: Any, sql_type: str) -> Column:
    """Convert a nested Python value to a single literal. ``lit`` would build an expression per element."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), sql_type
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine`` in O(n log n) steps."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    strides = nested_literal([2**power for power in range(31)], "array<int>")
    return bind_once(
        values,
        lambda array: aggregate(
            F.filter(strides, lambda s: s < size(array)), array, scan_step
        ),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    packed_df = df.select(struct("*").alias("row"), struct_col.alias("added"))
    return unpack_row(
        packed_df.select("row", "added.*"), packed_df.schema["added"].dataType.names
    )


def unpack_row(packed_df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Expand the ``row`` struct into the original columns and append ``added_cols``, which replace same-named ones."""
    original_cols = packed_df.schema["row"].dataType.names
    return packed_df.select(
        *(
            col("row")[name].alias(name)
            for name in original_cols
            if name.lower() not in added_cols
        ),
        *added_cols,
    )


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is small enough. Otherwise its join shuffles."""
    return broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def top_n_per_bucket(
    df: DataFrame, key: str, weight: str, num_buckets: int, n: int
) -> DataFrame:
    """Return the top ``n`` rows by ``weight`` per hash ``bucket`` of ``key``, with their 1-based rank in ``place``.

    This approximates the global top rows without a single task merging results from every partition.
    """
    rank = row_number().over(Window.partitionBy("bucket").orderBy(desc(weight), key))
    bucketed_df = df.withColumn("bucket", pmod(F.hash(key), num_buckets).cast("long"))
    return bucketed_df.withColumn("place", rank).filter(col("place") <= n)
