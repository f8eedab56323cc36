"""Base class for streaming jobs: query startup, checkpoint recovery and batch load IDs."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.files import SharedPath


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, and by default its tables, under one folder.

    Spark replays the uncommitted batch on restart, so `write_batch` must be idempotent, even after a partial write.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        """Apply a micro-batch to the stored tables. `load_id` is unique per batch and stable across retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at interval `every` (e.g. '1 minute'), or drain the backlog if unset."""
        checkpoint_dir = f"{self.folder}/position"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs reset if the checkpoint is lost, but the query then gets a new ID, so load IDs stay unique.
            query_id = json.loads(
                SharedPath(self.spark, f"{checkpoint_dir}/metadata").read_text()
            )["id"]
            self.write_batch(batch, f"{query_id}-{batch_id:010d}")

        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
