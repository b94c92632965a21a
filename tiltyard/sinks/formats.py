"""Export file formats. A writer is a function of ``(frame, path)``; each task writes its own part file."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.sinks.filesystem import entries

Writer = Callable[[DataFrame, str], None]

# RFC 4180 with a header row; leading and trailing whitespace in names is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MIN_BUCKETS = 8
INPUT_BYTES_PER_BUCKET = 256 << 20


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV files, each with a header."""
    frame.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files written by ``write_csv``, with all columns as strings."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)


def write_json(frame: DataFrame, path: str) -> None:
    """Write one JSON record per line, including null fields."""
    frame.write.json(path, ignoreNullFields=False)


def write_lines(frame: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as UTF-8 text, one value per line."""
    frame.write.text(path)


def write_parquet(frame: DataFrame, path: str) -> None:
    """Write a Parquet table."""
    frame.write.parquet(path)


def compute_bucket_count(input_bytes: int) -> int:
    """Return the number of ``BucketedFiles`` buckets to use for the given input size."""
    return max(MIN_BUCKETS, input_bytes // INPUT_BYTES_PER_BUCKET)


@dataclass(frozen=True)
class BucketedFiles:
    """A hash-bucketed file layout that supports key lookups without scanning the whole export.

    Partitioning by player would create billions of small files, and directory names that no file system accepts.
    Instead, each key is hashed to one of a fixed number of bucket directories, whose files are sorted by key.
    Spark splits a skewed bucket across several tasks and files. Directory names such as ``folder_of_16=3``
    encode the bucket count for readers.
    """

    key: tuple[str, ...]
    file_format: str

    def writer(self, num_buckets: int) -> Writer:
        """Return a writer that partitions rows into ``num_buckets`` buckets by key hash."""
        bucket_col = f"folder_of_{num_buckets}"

        def write(frame: DataFrame, path: str) -> None:
            bucketed_df = frame.withColumn(
                bucket_col, _folder(map(F.col, self.key), num_buckets)
            )
            sorted_df = bucketed_df.hint("rebalance", bucket_col).sortWithinPartitions(
                bucket_col, *self.key
            )
            sorted_df.write.partitionBy(bucket_col).save(
                path, self.file_format, **self._options
            )
            if not entries(frame.sparkSession, path):
                # Spark writes no files for empty input, which would leave readers unable to infer the schema.
                frame.limit(0).write.save(
                    f"{path}/{bucket_col}=0", self.file_format, **self._options
                )

        return write

    def fetch(self, spark: SparkSession, path: str, *key_values: str) -> DataFrame:
        """Return the rows for one key. CSV reads empty strings as null, so an empty key value matches both."""
        df = spark.read.load(path, self.file_format, **self._options)
        bucket_col = df.columns[-1]
        num_buckets = int(bucket_col.removeprefix("folder_of_"))
        df = df.filter(
            F.col(bucket_col) == _folder(map(F.lit, key_values), num_buckets)
        ).drop(bucket_col)
        for name, value in zip(self.key, key_values, strict=True):
            df = df.filter(
                F.col(name) == value if value else F.coalesce(name, F.lit("")) == ""
            )
        return df

    @property
    def _options(self) -> dict:
        return CSV_OPTIONS | {"multiLine": True} if self.file_format == "csv" else {}


def _folder(key_cols: Iterable[Column], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key_cols), num_buckets).cast("int")
