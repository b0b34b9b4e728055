"""Deliver payloads to an external consumer, such as an API client or a message queue."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.sources import filesystem

# Called on executors with a bounded batch of payloads and their keys. Must raise unless it accepts the whole batch.
Consumer = Callable[[pa.RecordBatch], None]


def deliver(payloads: DataFrame, consumer: Consumer) -> int:
    """Deliver each row (a ``payload`` and its key) at least once, in no particular order, and return the row count.

    If the consumer raises or an executor is lost, Spark retries the whole task, so the
    consumer may receive duplicate keys. The job fails once a task exhausts its retries.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            consumer(batch)
            yield pa.record_batch({"sent": [batch.num_rows]})

    return (
        payloads.mapInArrow(send_batches, "sent bigint").agg(F.sum("sent")).first()[0]
        or 0
    )


class FolderConsumer:
    """A consumer that writes each batch as a Parquet file to a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        filesystem.make_folder(spark, folder)
        self.folder = filesystem.qualify(spark, folder)

    def __call__(self, batch: pa.RecordBatch) -> None:
        fs, folder = pyarrow.fs.FileSystem.from_uri(
            self.folder.replace("s3a://", "s3://", 1)
        )
        file_name = f"{uuid.uuid4().hex}.parquet"
        # Readers ignore dot-prefixed files, so a partially written batch is never visible.
        pyarrow.parquet.write_table(
            pa.table(batch), f"{folder}/.{file_name}", filesystem=fs
        )
        fs.move(f"{folder}/.{file_name}", f"{folder}/{file_name}")

    def received(
        self, spark: SparkSession, key_columns: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Return the payloads delivered so far, deduplicated on the integer ``key_columns``."""
        ddl = ", ".join(
            [*(f"{column} bigint" for column in key_columns), "payload string"]
        )
        return (
            spark.read.schema(ddl)
            .parquet(self.folder)
            .dropDuplicates(list(key_columns))
        )
