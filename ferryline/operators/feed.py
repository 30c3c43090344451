"""Validate incoming feed records before they are inserted into the queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from ferryline.functions.json_values import is_valid_json
from ferryline.operators.joins import skew_aware_join, exclude_existing_keys
from ferryline.operators.ordering import first_per_group
from ferryline.sources.schemas import QUEUE

ARRIVAL_ORDER = ("received_at", "arrival_id")
REQUIRED_COLUMNS = ("row_id", "object_type", "properties", "last_changed_at")

REJECTED = "REJECTED"
INSERTED = "INSERTED"


def first_invalid_column(*, check_json: bool = False) -> Column:
    """Return the name of the first missing required column, or null if all are present.

    With ``check_json``, malformed JSON in ``properties`` also counts as invalid.
    """
    invalid_conditions = {name: col(name).isNull() for name in REQUIRED_COLUMNS}
    if check_json:
        invalid_conditions["properties"] = ~is_valid_json("properties")
    return coalesce(
        *(when(condition, name) for name, condition in invalid_conditions.items())
    )


def get_incomplete_arrivals(feed: DataFrame) -> DataFrame:
    """Return arrivals with a null required column, whose name is given in ``bad_column``."""
    return feed.withColumn("bad_column", first_invalid_column()).filter(
        "bad_column IS NOT NULL"
    )


def deduplicate_arrivals(feed: DataFrame) -> DataFrame:
    """Return the earliest complete arrival for each ``row_id``."""
    return first_per_group(
        feed.dropna(subset=REQUIRED_COLUMNS), ["row_id"], ARRIVAL_ORDER
    )


def classify_arrivals(feed: DataFrame, queue: DataFrame) -> DataFrame:
    """Classify each arrival in a ``verdict`` column.

    The verdict is REJECTED if validation fails (see ``bad_column``), KNOWN if the change is already
    queued, REPEAT if it duplicates an earlier arrival, and INSERTED otherwise. Nulls in inserted
    arrivals are filled with the queue's defaults.
    """
    validated = feed.withColumn("bad_column", first_invalid_column(check_json=True))
    first_new_arrivals = (
        exclude_existing_keys(validated, queue, "row_id")
        .filter("bad_column IS NULL")
        .groupBy("row_id")
        .agg(min_by("arrival_id", struct(*ARRIVAL_ORDER)).alias("first_new"))
    )
    verdict = (
        when(col("bad_column").isNotNull(), REJECTED)
        .when(col("first_new").isNull(), "KNOWN")
        .when(col("first_new") != col("arrival_id"), "REPEAT")
        .otherwise(INSERTED)
    )
    defaults = {
        name: coalesce(name, when(verdict == INSERTED, default))
        for name, default in QUEUE.defaults.items()
    }
    joined = skew_aware_join(validated, first_new_arrivals, ["row_id"])
    return joined.withColumns({"verdict": verdict, **defaults}).drop("first_new")
