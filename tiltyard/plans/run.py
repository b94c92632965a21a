"""Manage the inputs, settings and output directory of a single batch job run."""

import hashlib
import json
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tiltyard.sinks.filesystem import (
    entries,
    fingerprint,
    make_folder,
    publish,
    stored_bytes,
)
from tiltyard.sinks.formats import Writer, write_csv
from tiltyard.sinks.scratch import make_scratch_path, temporary_tables
from tiltyard.sources.tables import read_table, table_path

MAX_CONCURRENT_WRITES = 6


class OutputFolderInUse(ValueError):
    """The output folder holds the results of another job, other settings or other input."""


class JobRun:
    """Writes a job's outputs idempotently, so the job can be interrupted at any point and rerun.

    Each output is committed atomically, and a rerun skips completed outputs. The output directory records
    fingerprints of the job's settings and inputs and rejects mismatches, so results of different runs never mix.
    Use as a context manager: exiting the block waits for all pending writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        data_dir: str,
        output_dir: str | None,
        **settings,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = str(output_dir or make_scratch_path(spark, job_name)).rstrip("/")
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: list[Future] = []
        self._has_earlier_outputs = bool(entries(spark, self._folder))
        self._remember(
            "settings", json.dumps([job_name, settings], default=str, sort_keys=True)
        )

    def __enter__(self) -> "JobRun":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            for future in self._writes:
                future.result()

    def read(self, table: str) -> DataFrame:
        """Read an input table and record its fingerprint."""
        df = read_table(self._spark, self._data_dir, table)
        self._remember(
            table, fingerprint(self._spark, table_path(self._data_dir, table))
        )
        return df

    def input_bytes(self, table: str) -> int:
        """Return the stored size of an input table in bytes."""
        return stored_bytes(self._spark, table_path(self._data_dir, table))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back for downstream steps."""
        return self._spark.read.schema(df.schema).parquet(
            self.write(name, df.write.parquet)
        )

    def store_result(
        self, name: str, compute_fn: Callable[..., DataFrame], *args
    ) -> DataFrame:
        """Like ``store``, but for a step that executes eagerly, such as training. A rerun skips the call."""

        def write_result(staging_dir: str) -> None:
            with temporary_tables(self._spark):
                compute_fn(*args).write.parquet(staging_dir)

        return self._spark.read.parquet(self.write(name, write_result))

    def write(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write an output synchronously with ``write_fn``, unless an earlier run committed it. Returns its path."""
        path = f"{self._folder}/{name}"
        publish(self._spark, path, write_fn)
        return path

    def export(self, name: str, df: DataFrame, writer: Writer = write_csv) -> None:
        """Write an output asynchronously. Use this for outputs that no downstream step reads."""
        task = inheritable_thread_target(self._spark)(publish)
        path = f"{self._folder}/{name}"
        self._writes.append(
            self._pool.submit(
                task, self._spark, path, lambda staging_dir: writer(df, staging_dir)
            )
        )

    def _remember(self, key: str, value: str) -> None:
        metadata_dir = f"{self._folder}/_run/{key}"
        digest = hashlib.sha256(value.encode()).hexdigest()
        markers = entries(self._spark, metadata_dir)
        if markers and markers[-1].endswith(digest):
            return
        if markers and self._has_earlier_outputs:
            raise OutputFolderInUse(
                f"{self._folder} was written from other {key}; choose a new output folder"
            )
        make_folder(self._spark, f"{metadata_dir}/{len(markers):04d}-{digest}")
