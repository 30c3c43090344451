"""Event-time ordering for streams that read unordered files.

Each trigger reads all available files, sorts the rows by event time, and processes them in slices of bounded
size. Rows with the same timestamp stay in the same slice, so neither file order nor slice size affects
the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferryline.sources.schemas import DatePartition, TableSpec
from ferryline.storage.runs import Run
from ferryline.storage.tables import StoredTable
from ferryline.storage.workspace import Workspace
from ferryline.streaming.triggers import TriggerSchedule, start_stream

BatchHandler = Callable[[Run, DataFrame], object]

_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def get_out_of_order_table(workspace: Workspace, stream_name: str) -> StoredTable:
    """Return the table of late rows, stored as JSON, that arrived behind the stream's watermark."""
    schema = (
        StructType()
        .add("row_time", "timestamp", nullable=False)
        .add("content", "string", nullable=False)
    )
    return workspace.table(
        TableSpec(
            f"{stream_name}_out_of_order",
            schema,
            partition=DatePartition("date", "row_time"),
        )
    )


def start_ordered_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    handler: BatchHandler,
    schedule: TriggerSchedule,
    time_column: str,
    whole_instants: bool = False,
) -> StreamingQuery:
    """Start a stream that calls ``handler`` in event-time order. ``stream_df`` should have no per-trigger limit.

    The watermark is the latest event time of any earlier trigger. Older rows are written to the table from
    :func:`get_out_of_order_table` and counted in the trigger's report. With ``whole_instants``, rows exactly
    at the watermark are also treated as late.
    """
    watermark_log = workspace.checkpoint(f"{name}_marks")
    event_time = unix_micros(time_column)

    def process_batch(run: Run, df: DataFrame) -> None:
        version, stored_watermark = watermark_log.newest_entry()
        watermark = run.remember(
            "mark", lambda: _EARLIEST if stored_watermark is None else stored_watermark
        )
        is_late = coalesce(
            event_time <= watermark if whole_instants else event_time < watermark,
            lit(False),
        )
        stats = run.remember(
            "order",
            lambda: df.agg(
                count_if(is_late).alias("behind"), F.max(event_time).alias("last")
            )
            .first()
            .asDict(),
        )
        if stats["behind"]:
            late_df = df.filter(is_late).selectExpr(
                f"{time_column} AS row_time", "to_json(struct(*)) AS content"
            )
            get_out_of_order_table(workspace, name).append(late_df, run.name)
        with_time_slicing(handler, time_column, schedule)(run, df.filter(~is_late))
        if stats["last"] is not None and stats["last"] > watermark:
            watermark_log.create_entry(version + 1, stats["last"])
        run.report({"out_of_order": stats["behind"]})

    return start_stream(stream_df, workspace, name, process_batch, schedule)


def with_time_slicing(
    handler: BatchHandler, time_column: str, schedule: TriggerSchedule
) -> BatchHandler:
    """Wrap ``handler`` to process each micro-batch in consecutive time slices, each in its own child run."""

    def process_slices(run: Run, batch_df: DataFrame) -> None:
        # Sort so that each slice reads only its own range. The hash spreads a skewed timestamp across partitions.
        timed_df = batch_df.withColumn(
            "_time", coalesce(unix_micros(time_column), lit(_LATEST))
        )
        partitioned_df = timed_df.repartitionByRange(
            "_time", xxhash64(batch_df.columns[0])
        )
        sorted_df = run.stage(
            "ordered", lambda: partitioned_df.sortWithinPartitions("_time")
        )

        def compute_bounds() -> list[int]:
            num_slices = max(
                1, math.ceil(run.size_of("ordered") / schedule.bytes_per_slice)
            )
            quantiles = [index / num_slices for index in range(1, num_slices)]
            return sorted(
                {
                    int(x)
                    for x in quantiles
                    and sorted_df.approxQuantile("_time", quantiles, 0.1 / num_slices)
                }
            )

        for index, (lower, upper) in enumerate(
            pairwise([_EARLIEST, *run.remember("cuts", compute_bounds), _LATEST])
        ):
            in_slice = (col("_time") > lower) & (col("_time") <= upper)
            handler(
                run.child(f"slice-{index}"), sorted_df.filter(in_slice).drop("_time")
            )

    return process_slices
