"""Helper for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patchgauge.storage.scratch import scratch_scope


def start_batches(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass every micro-batch and its ID to ``process_batch``, resuming from the checkpoint in ``output_dir``.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes the available
    data and stops. Scratch tables are deleted after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(process_with_cleanup).start()
