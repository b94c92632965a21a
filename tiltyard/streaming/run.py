"""Manage the sources, queries and output directory of a streaming job run."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tiltyard.sinks.filesystem import run_if_changed
from tiltyard.sinks.keyed_table import KeyedTable
from tiltyard.sinks.scratch import make_scratch_path, temporary_tables
from tiltyard.sources.tables import read_table, stream_table, table_path

FILES_PER_BATCH = 1_000
POLL_INTERVAL_SECONDS = 5

# Without a watermark, state outgrows the heap, so default to RocksDB unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamRun:
    """Context manager that starts a job's streaming queries, awaits them on exit, and stops all if one fails."""

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        data_dir: str,
        output_dir: str | None,
        files_per_batch: int,
        every: str | None,
    ):
        self.folder = str(output_dir or make_scratch_path(spark, job_name)).rstrip("/")
        self._spark = spark
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            running = self._queries if exc_value is None else []
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self._spark, self._data_dir, table_name, self._files_per_batch
        )

    def table(
        self, name: str, key_columns: Sequence[str], schema: StructType
    ) -> KeyedTable:
        """Return a keyed table in the output directory."""
        return KeyedTable(self._spark, f"{self.folder}/{name}", key_columns, schema)

    def derived_table(
        self,
        name: str,
        key_columns: Sequence[str],
        source_table: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        """Build a keyed table from a static input table. Later runs rebuild it only if the input has changed."""
        derived_df = transform(read_table(self._spark, self._data_dir, source_table))
        table = self.table(name, key_columns, derived_df.schema)
        rebuild = partial(table.replace, table.next_version(), derived_df)
        run_if_changed(
            self._spark,
            table_path(self._data_dir, source_table),
            f"{self.folder}/_run/{name}",
            rebuild,
        )
        return table

    def append(self, name: str, stream_df: DataFrame) -> Callable[[], DataFrame]:
        """Append the stream to a Parquet table exactly once and return a function that reads the table."""
        path = f"{self.folder}/{name}"
        self._start(name, stream_df.writeStream.format("parquet").option("path", path))
        return lambda: self._spark.read.schema(stream_df.schema).parquet(path)

    def for_each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch's new and updated rows and its id. Batches may be replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(self._spark):
                handler(batch_df, batch_id)

        self._start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def keep_current(
        self, name: str, aggregated_df: DataFrame, key_columns: Sequence[str]
    ) -> KeyedTable:
        """Upsert each micro-batch's updated rows from a streaming aggregation into a keyed table."""
        table = self.table(name, key_columns, aggregated_df.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < table.next_version():
                # This replayed batch is already written, but it must still run for Spark to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, batch_df)

        self.for_each_batch(name, aggregated_df, upsert_batch)
        return table

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).trigger(**self._trigger)
        with _apply_state_store_defaults(self._spark):
            self._queries.append(writer.start())


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a query starts; the query keeps its own copy."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
