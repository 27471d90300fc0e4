"""A Parquet file streaming source, and a helper that replays a stored table through it."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterhouse.session import changed_settings
from meterhouse.sources.layouts import Layout
from meterhouse.sources.locations import Location
from meterhouse.sources.segments import Segment, partition_folders, write_partitioned
from meterhouse.sources.tables import VersionedTable


@dataclass(frozen=True)
class FileStream:
    """The file source and streaming configuration for one job.

    Attributes:
        inbox: The input directory. Files must appear atomically, as landed deliveries do.
        schema: The explicit schema used to read every file.
        checkpoint: The checkpoint location for this job's progress and state.
        interval: The trigger interval, such as ``"1 minute"``. If unset, the job processes available files and stops.
        partitions: The number of state partitions, by default the session's shuffle partition count. Each partition
            writes a few files per batch regardless of its size, and the count is fixed when the job first starts.
    """

    inbox: Location
    schema: StructType | str
    checkpoint: Location
    interval: str | None = None
    partitions: int | None = None

    def read(self) -> DataFrame:
        """Read incoming files as a streaming DataFrame."""
        reader = self.inbox.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        # By default Spark ignores files a week older than the newest one, and files moved here may be that old.
        return reader.option("maxFileAge", "36500d").parquet(str(self.inbox))

    def start(
        self,
        rows: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch of ``rows`` to ``write_batch`` in order. The last batch is replayed after a crash."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode(output_mode).option(
            "checkpointLocation", str(self.checkpoint)
        )
        # A streaming query copies the session config at startup, so a temporary override is enough.
        settings = (
            {"spark.sql.shuffle.partitions": self.partitions} if self.partitions else {}
        )
        with changed_settings(rows.sparkSession, settings):
            return writer.trigger(**trigger).foreachBatch(write_batch).start()

    def commit_once(
        self, table: VersionedTable, segments: Sequence[Segment], batch_id: int
    ) -> None:
        """Append a micro-batch's staged segments idempotently by committing the batch ID along with the data.

        A job that has lost its checkpoint rereads all files. Its commits are rejected to avoid duplicating the data.
        """
        base = table.snapshot()
        progress_key = f"stream:{self.inbox}"
        query_id = json.loads((self.checkpoint / "metadata").read_text())["id"]
        last_query_id, last_batch_id = base.progress.get(progress_key, (query_id, -1))
        if last_query_id != query_id:
            raise RuntimeError(
                f"{self.checkpoint} is not the checkpoint that {table.name} was fed from"
            )
        if last_batch_id < batch_id:
            table.commit(
                "append",
                base,
                add=segments,
                progress={progress_key: (query_id, batch_id)},
            )


class Replay:
    """Moves a table's rows into an input directory batch by batch, to run a streaming job over historical data."""

    def __init__(self, rows: DataFrame, batch_key: Column, folder: Location):
        """Partition ``rows`` by ``batch_key``. Batches are released in lexicographic key order."""
        layout = Layout("arrival", "value")
        write_partitioned(
            rows.withColumn(layout.column, batch_key),
            folder / "waiting",
            [layout],
            rows.columns,
        )
        self.waiting = list(partition_folders(folder / "waiting", layout).values())
        self.inbox = folder / "inbox"
        self.inbox.make_folder()

    def release(self, num_batches: int = 1) -> None:
        """Move the next ``num_batches`` pending batches into the input directory."""
        for batch_folder in self.waiting[:num_batches]:
            batch_folder.move_to(self.inbox / batch_folder.name)
        del self.waiting[:num_batches]

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Release one batch at a time and restart the job for each. The job must stop once it has caught up."""
        for _ in range(max(len(self.waiting), 1)):
            self.release()
            start_job().awaitTermination()
