"""Base classes for streaming jobs with exactly-once micro-batch semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from monthwise.core.execution import cached
from monthwise.session import borrowed_defaults


class StreamJob(ABC):
    """A job that applies micro-batches to tables in its output directory."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply one micro-batch. An interrupted batch is replayed with the same `load_id`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in the output directory.

        With a trigger `interval`, such as "10 minutes", the job keeps running. Otherwise it stops
        after processing all currently available data.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self._consume)
        with borrowed_defaults(self.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/progress"
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _consume(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, f"batch-{batch_id}")


class AggregatingJob(StreamJob):
    """A job whose micro-batches are the updated rows of a streaming aggregation."""

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return super().start(self.aggregate(stream_df), interval)

    def _consume(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changed_df:
            # Materialize the batch so the state store advances even when its loads are skipped.
            changed_df.count()
            super()._consume(changed_df, batch_id)
