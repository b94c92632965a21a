"""Directory operations on any Hadoop-compatible file system."""

import hashlib
import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize a path to a fully qualified URI."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names in sorted order, skipping the hidden ones that Spark also ignores."""
    filesystem, hadoop_path = locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of file count, size and modification time, used to detect changes to a table."""
    filesystem, hadoop_path = locate(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    modified_at = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} {summary.getLength()} {modified_at}"


def run_if_changed(
    spark: SparkSession, source: str, records: str, step: Callable[[], None]
) -> None:
    """Run ``step`` unless the markers in ``records`` show that ``source`` is unchanged since the last completed run."""
    source_hash = hashlib.sha256(
        f"{source} {fingerprint(spark, source)}".encode()
    ).hexdigest()
    previous_runs = entries(spark, records)
    if not previous_runs or not previous_runs[-1].endswith(source_hash):
        step()
        make_folder(spark, f"{records}/{len(previous_runs):06d}-{source_hash}")


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Atomically publish the output of ``write`` at ``path``. Do nothing if the path already exists.

    Output is written to a hidden staging directory and then renamed, so partial output from an interrupted run
    is invisible to both readers and the next run.
    """
    filesystem, hadoop_path = locate(spark, path)
    if filesystem.exists(hadoop_path):
        logger.info("kept %s from an earlier run", path)
        return
    staging_path = f"{hadoop_path.getParent().toString()}/_staging-{uuid4().hex}"
    write(staging_path)
    if not filesystem.rename(locate(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")
    logger.info("wrote %s", path)
