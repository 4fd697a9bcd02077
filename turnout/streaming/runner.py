"""Connect streaming file sources to incrementally updated tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnout.sources.readers import create_file_stream_reader
from turnout.sources.schemas import SCHEMAS


def read_source_stream(
    spark: SparkSession, table_name: str, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a source table from a directory of incoming Parquet files."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(folder)
    )


class StreamingTable(ABC):
    """A persisted table updated incrementally from its input. All state needed to resume is stored in ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently. Replaying a fully or partially applied batch gives the same result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If omitted, process available data and stop."""
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )
