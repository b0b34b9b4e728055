"""Write a stream to a dataset with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tallygraph.sources.dataset import Dataset
from tallygraph.workspace import scratch_scope

# Maps a stream name to a micro-batch ID.
Receipt = Mapping[str, int]

# Receives a micro-batch and its ``Receipt``. Must commit exactly once, passing the ``Receipt`` as ``batches``.
BatchWriter = Callable[[DataFrame, Receipt], None]


def process_available_batches(
    stream: DataFrame,
    target: Dataset,
    stream_name: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` for each micro-batch of data that has arrived since the last run, then return.

    After a failure, Spark replays the in-flight batch. The batch ID is committed atomically with
    the data, so a replay of an already committed batch is detected and skipped.
    Scratch tables are released at the end of each batch.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > target.batches.get(stream_name, -1):
            with scratch_scope(target.spark):
                write_batch(batch_df, {stream_name: batch_id})
        else:
            # Force evaluation: a stateful stream only updates its state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    query = (
        stream.writeStream.foreachBatch(write_if_uncommitted)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/_streams/{stream_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
