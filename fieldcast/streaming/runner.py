"""Shared helper for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldcast.sources.storage import staging_scope


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    root: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` and checkpoints to `root/checkpoint`.

    A batch replayed after a restart has the same label, which stored tables use to apply it exactly once.
    With a `trigger_interval` such as "1 minute" the query keeps running; otherwise it processes all
    available input and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging_scope():
            write_batch(batch, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
