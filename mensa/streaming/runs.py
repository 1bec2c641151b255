"""How the streams of this package run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    rows: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``work(batch, batch_id)`` for each micro-batch; progress is kept in ``checkpoint``.

    With ``available_now`` the stream takes what has landed and stops;
    otherwise it looks for new rows every minute.
    """
    writer = rows.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
