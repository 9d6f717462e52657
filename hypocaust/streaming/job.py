"""Base class for streaming jobs, providing checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hypocaust.session import materialise
from hypocaust.sources.tables import TableSpec
from hypocaust.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Processes streams of raw rows into warehouse tables in micro-batches.

    On restart, Spark retries the unfinished batch with the same batch ID. Each write uses a step
    name derived from that ID as its idempotency key, so committed writes are not repeated. The
    checkpoint is stored in the warehouse because it is only valid together with those tables.
    """

    name: ClassVar[str]
    # The raw source tables, in the order that `start` expects their streams.
    sources: ClassVar[tuple[TableSpec, ...]]
    # Whether the job uses the maximum `written_at` as its clock, so input must arrive in that order.
    needs_order: ClassVar[bool] = False
    # Whether `prepare` aggregates in Spark's state store. If so, batches contain only updated rows.
    stateful: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.checkpoint = f"{warehouse.folder}/streams/{self.name}"

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, step: str) -> None:
        """Write one micro-batch of the prepared stream, using `step` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all input processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.stateful:
            # The batch must be fully evaluated exactly once for its state to be committed.
            # AQE is disabled in a stateful query's session, so switch to the warehouse's session.
            spark = self.warehouse.spark
            materialised = materialise(batch).coalesce(
                spark.sparkContext.defaultParallelism
            )
            batch = spark.createDataFrame([], batch.schema).limit(0).union(materialised)
        self.apply(batch, f"{self.name}-{batch_id}")
