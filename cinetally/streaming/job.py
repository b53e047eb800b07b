"""Base class for streaming jobs: output directory, trigger and exactly-once writes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cinetally import files
from cinetally.session import scoped_settings, get_shuffle_partitions
from cinetally.sinks.keyed_table import AppendOnlyTable, KeyedTable
from cinetally.workspace import temporary_table

# Process all available data, then stop. Use {"processingTime": ...} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# There is no watermark, so state is never evicted and must be kept on disk, not on the heap.
# Values already set on the Spark session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job that stores its output tables and checkpoints under `folder`.

    When restarted on the same folder, it resumes from its checkpoints. Append streams rely on the
    file sink's metadata log for exactly-once output. Other tables use the batch ID as their
    version, so replaying a batch after a failure is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ):
        self.spark = spark
        self.folder = folder
        self.trigger = trigger
        self.queries: list[StreamingQuery] = []

    def wait(self) -> None:
        """Block until the job's queries terminate. If one fails, stop the rest and raise."""
        try:
            while self.queries:
                self.queries = [
                    q for q in self.queries if not q.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the job's queries. Any in-progress batch is reprocessed on restart."""
        while self.queries:
            self.queries.pop().stop()

    def _table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, files.join(self.folder, name), schema, keys)

    def _log(self, name: str, schema: str, keys: Sequence[str] = ()) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, files.join(self.folder, name), schema, keys)

    def _append(self, stream_df: DataFrame, name: str) -> None:
        """Start appending a stream to the Parquet table `name`."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", files.join(self.folder, name)
        )
        self._start(writer, name)

    def _appended(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(files.join(self.folder, name))

    def _process(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Start a stateless stream, calling `batch_fn` with each micro-batch and its ID."""
        self._start(stream_df.writeStream.foreachBatch(batch_fn), "batches")

    def _publish(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> None:
        """Start a streaming aggregation, calling `batch_fn` with each micro-batch and its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materializing evaluates the whole batch once. This commits its state even if
            # `batch_fn` skips an already applied batch, and avoids recomputation on repeated reads.
            with temporary_table(batch_df) as materialized_df:
                batch_fn(materialized_df, batch_id)

        self._start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
            "batches",
        )

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint_path = files.join(self.folder, "checkpoints", name)
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_partitions(self.spark)
        )
        with scoped_settings(self.spark, settings):
            query = writer.trigger(**self.trigger).start(
                checkpointLocation=checkpoint_path
            )
        self.queries.append(query)
