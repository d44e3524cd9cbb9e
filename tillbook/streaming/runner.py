"""Read source tables as streams and run checkpointed streaming queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillbook.errors import SourceChangedError
from tillbook.operators.sizes import planned_bytes
from tillbook.sources.files import Folder
from tillbook.sources.landing import table_path
from tillbook.sources.schemas import SCHEMAS
from tillbook.tasks import in_small_tasks, read_in_small_tasks
from tillbook.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

BATCH_BYTES = 16 << 30
REPLAY_BATCHES = 3


class StreamRunner:
    """Manages the sources, working directory and trigger of one streaming job in a warehouse.

    Args:
        batch_bytes: Maximum input bytes per table per micro-batch. A single file may exceed it.
        interval: Trigger interval. If omitted, the job stops after processing the available data.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, batch_bytes: int, interval: str | None
    ):
        if batch_bytes < 1:
            raise ValueError("the size of a batch must be positive")
        if warehouse.source.database:
            raise ValueError("streams read files; the source must be a folder")
        self.spark = warehouse.spark
        self.source = warehouse.source
        self.path = f"{warehouse.path}/_streams/{name}"
        self.batch_bytes = batch_bytes
        self.interval = interval

    def read(self, table: str) -> DataFrame:
        """Read a source table as a stream using its declared schema.

        A directory is read in place and must be append-only, since every new file is treated as
        new rows. A single-file table can only be replayed; see :meth:`replay`.
        """
        self.source.check(table)
        if Folder(self.spark, self.source.location).is_file(f"{table}.parquet"):
            return self.replay(table)
        if Folder(self.spark, self.path).has(f"replay/{table}"):
            raise SourceChangedError(table, self.path)
        path = table_path(self.source.location, table)
        return self._open(
            table, path, recursiveFileLookup=True, maxBytesPerTrigger=self.batch_bytes
        )

    def replay(self, table: str) -> DataFrame:
        """Replay a single-file table as a bounded stream.

        A file cannot span micro-batches, so it is first split into at least three chunks. It also
        cannot receive new rows, so a trigger interval is rejected.

        Raises:
            SourceChangedError: The file has changed since this job started replaying it.
        """
        if self.interval:
            raise ValueError(
                f"{table} is a single file; a lasting stream needs a folder of files"
            )
        (file,) = Folder(self.spark, self.source.location).entries(f"{table}.parquet")
        chunks = Folder(self.spark, f"{self.path}/replay/{table}")
        version_marker = f"_CUT_FROM-{file.size}-{file.modified}"
        if not chunks.has(version_marker):
            if chunks.names("_CUT_FROM-*"):
                raise SourceChangedError(table, self.path)
            df = self.source.table(table)
            num_chunks = max(REPLAY_BATCHES, math.ceil(file.size / self.batch_bytes))
            chunk_size = max(math.ceil(df.count() / num_chunks), 1)
            df.write.option("maxRecordsPerFile", chunk_size).parquet(
                chunks.path, mode="overwrite"
            )
            chunks.touch(version_marker)
        return self._open(table, chunks.path, maxFilesPerTrigger=1)

    def run(self, writer: DataStreamWriter) -> None:
        """Run until all available input is processed or, with an interval, until stopped."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.path}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Run a handler on each micro-batch. Long-running jobs reload static tables every batch."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self.interval:
                self.source.reopen()
            handler(in_small_tasks(batch, input_bytes=planned_bytes(batch)), batch_id)

        self.run(stream.writeStream.foreachBatch(process_batch))

    def _open(self, table: str, path: str, **options: int) -> DataFrame:
        def read_stream(session: SparkSession) -> DataFrame:
            return (
                session.readStream.schema(SCHEMAS[table])
                .options(**options)
                .parquet(path)
            )

        return read_in_small_tasks(self.spark, read_stream)
