"""Write text files with custom names from the executors, such as one CSV per tournament and table.

Spark's writers only produce directories of part files. Here, records are serialized in the JVM, shuffled once by output
file and sorted, and each task streams its files out sequentially. A file too large for a spreadsheet or a single task
is split into numbered parts (the ``volume`` column), each of which is a complete file.

Tasks write to a hidden temporary file and then rename it, and file contents are deterministic, so retries are
idempotent. The output directory can be on any file system supported by both Spark and ``pyarrow.fs``.
"""

import csv
import io
import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.filesystem import make_folder, qualify_path
from tiltyard.sinks.formats import CSV_OPTIONS
from tiltyard.sinks.scratch import materialize, temporary_tables

RECORDS_PER_FILE = 500_000
_INDEX = "folder string, file string, records long, bytes long"


@dataclass(frozen=True)
class _FileTemplate:
    """A file's name and static text: section headers, record separator and footer."""

    stem: str
    suffix: str
    heads: list[str]
    separator: str
    tail: str


def write_named_files(
    path: str,
    folders: DataFrame,
    csv_files: Mapping[str, DataFrame],
    json_files: Mapping[str, Mapping[str, DataFrame]],
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the same set of files into each ``folder``, and list them in the Parquet table ``index``.

    Each table must have a target ``folder``, a ``record`` struct to write, and an integer array ``order`` as the sort
    key; ties are broken by the serialized record. A CSV file holds one table, and a JSON file is an object with a list
    of records for each of its tables. Files are written even if they have no records.
    """
    layouts, sections_by_layout = [], []
    for stem, table in csv_files.items():
        layouts.append(
            _FileTemplate(
                stem,
                "csv",
                [_format_csv_line(table.schema["record"].dataType.names)],
                "",
                "\n",
            )
        )
        sections_by_layout.append(
            [_select_rendered_text(table, F.to_csv("record", CSV_OPTIONS))]
        )
    for stem, tables in json_files.items():
        section_headers = [
            ("\n],\n" if i else "{\n") + f"{json.dumps(name)}: ["
            for i, name in enumerate(tables)
        ]
        layouts.append(_FileTemplate(stem, "json", section_headers, ",", "\n]\n}\n"))
        sections_by_layout.append(
            [
                _select_rendered_text(
                    df, F.to_json("record", {"ignoreNullFields": False})
                )
                for df in tables.values()
            ]
        )
    # A marker row with null text starts each section, so empty sections still get a header.
    markers_df = folders.select(
        "folder",
        F.posexplode(
            F.lit([list(range(len(sections))) for sections in sections_by_layout])
        ),
    )
    dfs = [markers_df.selectExpr("folder", "pos AS layout", "explode(col) AS section")]
    dfs += [
        section_df.withColumns(
            {"layout": F.lit(layout_idx), "section": F.lit(section_idx)}
        )
        for layout_idx, sections in enumerate(sections_by_layout)
        for section_idx, section_df in enumerate(sections)
    ]
    spark = folders.sparkSession
    make_folder(spark, path)
    with temporary_tables(spark):
        combined_df = materialize(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        )
        file_key = ["folder", "layout", "volume"]
        partitioned_df = _split_into_parts(combined_df, records_per_file).repartition(
            *file_key
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *file_key, "section", "order", "text"
        ).select(*file_key, "section", "text")
        write_partition = partial(_write_files, qualify_path(spark, path), layouts)
        sorted_df.mapInArrow(write_partition, _INDEX).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``folder``, ``file``, ``records`` and ``bytes`` for each file written by ``write_named_files``."""
    return spark.read.schema(_INDEX).parquet(f"{path}/index")


def _select_rendered_text(table: DataFrame, text: Column) -> DataFrame:
    return table.select(
        "folder", F.col("order").cast("array<long>"), text.alias("text")
    )


def _format_csv_line(fields: Iterable[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _split_into_parts(df: DataFrame, records_per_file: int) -> DataFrame:
    """Hash-partition each file's records into as many parts as needed, replicating its section markers to each."""
    num_parts = F.ceil(F.count("text") / records_per_file).alias("volumes")
    large_files_df = df.groupBy("folder", "layout").agg(num_parts).filter("volumes > 1")
    with_part_counts_df = join_skewed_lookup(
        df, large_files_df, ["folder", "layout"], "left"
    ).fillna(1, ["volumes"])
    assigned_part = F.array(F.pmod(F.xxhash64("order", "text"), "volumes") + 1)
    all_parts = F.sequence(F.lit(1).cast("long"), "volumes")
    return with_part_counts_df.withColumn(
        "volume",
        F.explode(F.when(F.isnull("text"), all_parts).otherwise(assigned_part)),
    )


def _write_files(
    uri: str, layouts: list[_FileTemplate], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (folder, layout_idx, part_num), file_rows in groupby(rows, itemgetter(0, 1, 2)):
        layout = layouts[layout_idx]
        temp_path = f"{root}/{folder}/.{uuid4().hex}"
        file_name = (
            f"{layout.stem}.{layout.suffix}"
            if part_num == 1
            else f"{layout.stem}.{part_num}.{layout.suffix}"
        )
        filesystem.create_dir(f"{root}/{folder}")
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            record_count, separator = 0, ""
            for *_, section_idx, text in file_rows:
                if text is None:
                    stream.write(layout.heads[section_idx].encode())
                    separator = ""
                else:
                    stream.write(f"{separator}\n{text}".encode())
                    record_count, separator = record_count + 1, layout.separator
            stream.write(layout.tail.encode())
            size_bytes = stream.tell()
        filesystem.move(temp_path, f"{root}/{folder}/{file_name}")
        yield pa.record_batch(
            {
                "folder": [folder],
                "file": [file_name],
                "records": [record_count],
                "bytes": [size_bytes],
            }
        )
