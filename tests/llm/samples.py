"""Synthetic documents and shared helpers for the LLM tests."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "text_hash",
    "start",
    "ids",
    "score",
    "spans",
    "fingerprint",
    "n_bytes",
    "partition",
    "tree",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's we'll THEY'RE 'd ''s don't'll x' 's",
    "a  b \n c\n\nd  e  f　　g \x85h\x1c i  ",
    "<|endoftext|> in <|endoftext|><|startoftext|>the  <|endoftext|>  middle<|ENDOFTEXT|>",
    "Zoë J̌ İstanbul ΟΔΟΣ é ́x straße 12.5,000 ½ x².",
    "日本語のテキスト、中文。 राम 🙂👍🏽 \U00031350a \x00 nul\x00",
    "end.,.. a.b,c.\nNext line,\r\n",
]


def random_text(seed, num_words):
    """Generate deterministic random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def edge_case_rows():
    """Return ``(doc_id, text)`` rows with edge-case and very long texts, duplicate rows, duplicate ids and null ids."""
    duplicate_text = random_text("repeated", 60)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, random_text("long", 30_000)),
        (2**62, "x" * 5_000),
        *[(70, duplicate_text)] * 3,
        (70, random_text("same id", 50)),
        (None, random_text("no id", 50)),
        (None, random_text("no id either", 50)),
        (None, None),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_input_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table_name}.parquet").select(
                    columns
                )
            )
        )
    )


def documents_from_bytes(spark, rows):
    """Create a documents DataFrame from raw bytes, which may be invalid UTF-8."""
    return spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )


def write_table(df, data_dir, table_name):
    df.write.parquet(f"{data_dir}/{table_name}.parquet")


def run_sql(data_dir, table_name, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
    )
    return connection.sql(sql).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_executed_shuffles(df):
    """Execute the DataFrame and count the shuffles in its final plan, after AQE has pruned empty branches."""
    df.collect()
    return len(
        re.findall(
            r"\bExchange ", get_executed_plan(df).partition("== Initial Plan ==")[0]
        )
    )


def to_multiset(rows):
    return Counter(map(tuple, rows))
