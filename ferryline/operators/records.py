"""Look up records in a mirror of the destination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from ferryline.functions.addresses import ADDRESS_COLUMNS, BY_ID
from ferryline.operators.ordering import last_per_group


def _address_by_id(records: DataFrame, *columns: str) -> DataFrame:
    return records.selectExpr(
        "object_type", f"'{BY_ID}' AS id_property", "target_id AS target_key", *columns
    )


def _address_by_business_key(records: DataFrame, *columns: str) -> DataFrame:
    return records.filter(
        "business_key_property != '' AND business_key != ''"
    ).selectExpr(
        "object_type",
        "business_key_property AS id_property",
        "business_key AS target_key",
        *columns,
    )


def aggregate_locks_by_address(records: DataFrame) -> DataFrame:
    """Return each address's record count (``matches``) and the time until which all are locked.

    Ids are unique, so only business keys need to be aggregated.
    """
    grouped = _address_by_business_key(records, "locked_until").groupBy(
        *ADDRESS_COLUMNS
    )
    business_key_locks = grouped.agg(
        count("*").alias("matches"),
        expr(
            "IF(count(locked_until) = count(*), min(locked_until), NULL) AS locked_until"
        ),
    )
    return _address_by_id(records, "1L AS matches", "locked_until").unionByName(
        business_key_locks
    )


def is_unlocked(as_of: Column) -> Column:
    """Return whether ``locked_until`` is null or no later than ``as_of``."""
    return coalesce(col("locked_until") <= as_of, lit(True))


def is_writable(as_of: Column) -> Column:
    """Return whether an address has at least one unlocked record at ``as_of``.

    Requires a prior join with :func:`aggregate_locks_by_address`.
    """
    return col("matches").isNotNull() & is_unlocked(as_of)


def select_record_per_address(records: DataFrame, *columns: str) -> DataFrame:
    """Return the ``record_id`` and ``columns`` of the record with the highest id for each address."""
    select_exprs = ("target_id AS record_id", *columns)
    business_key_records = last_per_group(
        _address_by_business_key(records, *select_exprs), ADDRESS_COLUMNS, ["record_id"]
    )
    return _address_by_id(records, *select_exprs).unionByName(business_key_records)
