"""Read raw text files, such as CSV sheets and link lists, as rows of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables that store one whole file per row, mapped to their ID column.
FILE_TABLES = {
    "link_lists": "list_id",
    "hero_sheets": "sheet_id",
    "matchup_sheets": "sheet_id",
}


def read_files(spark: SparkSession, pattern: str, table: str) -> DataFrame:
    """Return one row per non-empty UTF-8 file, with an ID hashed from its ``path`` and its contents as ``body``."""
    if table not in FILE_TABLES:
        raise ValueError(f"table must be one of {', '.join(FILE_TABLES)}, not {table}")
    path = F.col("_metadata.file_path")
    text_without_bom = F.regexp_replace("value", r"\A\ufeff", "")
    files_df = spark.read.text(pattern, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.xxhash64(path).alias(FILE_TABLES[table]),
        text_without_bom.alias("body"),
        path.alias("path"),
    )
