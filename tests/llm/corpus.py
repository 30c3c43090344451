"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally, plus some that require escaping.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "rank",
    "range",
    "count",
    "added",
    "draw",
    "words",
    "pieces",
    "x",
    "a.b",
    "c`d",
)

_SYLLABLES = "ba ke li mo nu ra se ti vo za pel dor min".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "ta")
]


def generate_text(num_words, seed):
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def make_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def conflicting_columns_preserved(rows):
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
