"""Helpers for starting streams that process each trigger as a restartable run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ferryline.functions.times import utc_now
from ferryline.settings import POLL_INTERVAL
from ferryline.sources.inputs import BYTES_PER_TRIGGER
from ferryline.storage.runs import Run
from ferryline.storage.workspace import Workspace


@dataclass(frozen=True)
class TriggerSchedule:
    """Trigger settings. ``every`` is the processing-time interval, or ``None`` to run until the input is drained.

    Streams that sort their input by event time process about ``bytes_per_slice`` of it at a time.
    """

    every: timedelta | None = POLL_INTERVAL
    clock: Callable[[], datetime] = utc_now
    bytes_per_slice: int = BYTES_PER_TRIGGER


EVERY_POLL = TriggerSchedule()
UNTIL_DRAINED = TriggerSchedule(every=None)


def start_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    handler: Callable[[Run, DataFrame], object],
    schedule: TriggerSchedule,
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint, calling ``handler`` for each micro-batch.

    After a restart, Spark replays the unfinished micro-batch with the same rows. The replay reuses the same
    run and its original ``as_of`` time, so completed steps and table writes are not repeated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = workspace.named_run(f"{name}/trigger-{batch_id}", schedule.clock())
        as_of = datetime.fromisoformat(run.remember("clock", run.as_of.isoformat))
        handler(replace(run, as_of=as_of), batch_df)

    writer = stream_df.writeStream.option(
        "checkpointLocation", workspace.checkpoint(name).path
    ).foreachBatch(process_batch)
    if schedule.every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{schedule.every.total_seconds()} seconds"
    ).start()
