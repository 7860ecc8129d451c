"""Running ``foreachBatch`` jobs to the end of their input, with recovery.

A job is a streaming DataFrame plus a batch function ``f(batch_df, id)``.
Progress (which files or offsets each batch id covers) is kept in the
checkpoint folder, so a stopped or failed job restarts at the first batch
not committed and replays it with the same input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class StopAfterBatch(Exception):
    """Raised by a batch function to stop a job after a given batch."""


def run_to_end(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
):
    """Run the job over everything available now and wait for it to finish.

    With ``available_now=False`` the query keeps running on new input and
    is returned without waiting.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
