"""Ingest raw files into the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiltyard.sinks.filesystem import entries, make_folder, publish
from tiltyard.sources.files import read_files
from tiltyard.sources.tables import table_path


def import_files(
    spark: SparkSession, data_dir: str, pattern: str, table: str
) -> DataFrame:
    """Append CSV sheets or link lists, one row per file, to a table in ``data_dir``.

    ``pattern`` is a file, a directory or a glob. Previously imported paths are skipped. Returns the id
    and the path of every file in the table.
    """
    files = read_files(spark, pattern, table)
    table_dir = table_path(data_dir, table)
    make_folder(spark, table_dir)

    def read_imported_files() -> DataFrame:
        return spark.read.schema(files.schema).parquet(
            table_dir, recursiveFileLookup=True
        )

    new_files = files.join(read_imported_files(), "path", "left_anti")
    publish(
        spark,
        f"{table_dir}/import-{len(entries(spark, table_dir)):06d}",
        new_files.write.parquet,
    )
    return read_imported_files().drop("body")
