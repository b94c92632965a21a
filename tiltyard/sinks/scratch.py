"""Intermediate tables materialized in a scratch directory shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tiltyard.sinks.filesystem import locate, stored_bytes

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_paths: ContextVar[list[str]] = ContextVar("folders_of_step")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If none is set, only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiltyard-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_checkpoint_dir(spark)}/tiltyard/{prefix}-{uuid4().hex}"


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute the DataFrame once, write it as Parquet and read it back, using ``spark`` or its own session.

    This truncates the lineage, and the result survives executor loss. Unlike a checkpoint it also has accurate
    size statistics, so Spark broadcasts it when it is small and shuffles it otherwise.
    """
    spark = spark or frame.sparkSession
    path = make_scratch_path(spark, "table")
    frame.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _step_paths.get([]).append(path)
    return materialized_df


def materialize_and_measure(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *[column.alias(name) for name, column in metrics.items()]
        )
    )
    return materialized_df, observation.get


def get_table_bytes(table: DataFrame) -> int:
    """Return the on-disk size in bytes of a table returned by ``materialize``."""
    return stored_bytes(table.sparkSession, _materialized_paths[table])


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    token = _step_paths.set(paths := [])
    try:
        yield
    finally:
        _step_paths.reset(token)
        for path in paths:
            _delete_folder(spark, path)


def materialize_result(
    spark: SparkSession, compute: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it materialized."""
    with temporary_tables(spark):
        result_df = materialize(compute(*args))
        result_path = _step_paths.get().pop()
    _step_paths.get([]).append(result_path)
    return result_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned directly by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        if table not in _materialized_paths:
            raise ValueError("only a table returned by materialize can be discarded")
        _delete_folder(table.sparkSession, _materialized_paths.pop(table))


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    filesystem, hadoop_path = locate(spark, scratch_path)
    filesystem.delete(hadoop_path, True)
