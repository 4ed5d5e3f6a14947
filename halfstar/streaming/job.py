"""Base class that manages output tables, checkpoints and the query lifecycle for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from halfstar.errors import DataCheckError
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.streaming.outputs import COMPACT_AFTER, BatchTables

_POLL_SECONDS = 5
_BEFORE_FIRST_BATCH = -1


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in `output_dir` and resumes from them on restart.

    With a trigger `interval` such as "1 minute", the job runs until stopped. Without one, it processes all available
    data and terminates, which suits scheduled runs.
    """

    TABLES: ClassVar[Mapping[str, Sequence[str]]]
    # Lookup key columns for each table that is read back during batch processing.
    LOOKED_UP_BY: ClassVar[Mapping[str, Sequence[str]]] = {}

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        interval: str | None = None,
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.tables = BatchTables(
            spark, f"{output_dir}/tables", self.TABLES, compact_after, self.LOOKED_UP_BY
        )
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._refusal: DataCheckError | None = None
        self._batch_schema: StructType | None = None

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit one materialized micro-batch to `tables`."""

    def wait(self) -> Self:
        """Block until the job terminates. If one of its queries fails, stop the others and raise."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
            if self._refusal:
                raise self._refusal
        if self._batch_schema and self.tables.is_blank():
            # No data has arrived yet. Commit an empty batch so readers get empty tables instead of missing ones.
            self._take(
                self.spark.createDataFrame([], self._batch_schema), _BEFORE_FIRST_BATCH
            )
        return self

    def stop(self) -> None:
        """Stop all queries immediately. Any incomplete batch is reprocessed on restart."""
        while self.queries:
            self.queries.pop().stop()

    def _run(self, df: DataFrame, output_mode: str = "append") -> Self:
        """Start the main query, which passes each micro-batch of `df` to `apply`."""
        self._refusal, self._batch_schema = None, df.schema
        self._launch(
            df.writeStream.outputMode(output_mode).foreachBatch(self._take), "main"
        )
        return self

    def _set_aside(self, df: DataFrame, name: str) -> None:
        """Start appending `df` to a Parquet side table. Spark's file sink guarantees exactly-once writes."""
        self._launch(
            df.writeStream.format("parquet").option(
                "path", f"{self.output_dir}/{name}"
            ),
            name,
        )

    def _side_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output_dir}/{name}")

    def _launch(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint = f"{self.output_dir}/checkpoints/{name}"
        self.queries.append(
            writer.option("checkpointLocation", checkpoint)
            .trigger(**self._trigger)
            .start()
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once, even if `apply` reads it multiple times.
        with scratch_scope(self.spark):
            try:
                self.apply(materialize(batch, self.spark), batch_id)
            except DataCheckError as error:
                self._refusal = error
                raise
