"""Select fetches from the fetch history and parse their HTML.

Fetches are selected using only their metadata columns. The HTML is read afterwards and shuffled at
most once, partitioned by ``fetch_id``, so a frequently polled URL does not cause skew.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tiltyard.functions.markup import HtmlPage
from tiltyard.operators.batches import prefer_small_batches
from tiltyard.operators.skew import (
    get_parallelism,
    join_large_payload,
    leaves_cores_idle,
)

HTTP_OK = 200
HTTP_NOT_FOUND = 404
# A Python worker buffers parsed results for at most this many characters of HTML, plus one page.
MAX_CHARS_PER_BATCH = 1 << 20


def is_successful() -> Column:
    """Check whether a fetch returned a page. Timeouts have a null status."""
    return F.col("status") == HTTP_OK


def is_terminal_status() -> Column:
    """Check whether a fetch has a terminal status that a retry would not change."""
    return F.col("status").isin(HTTP_OK, HTTP_NOT_FOUND)


def get_latest_fetches(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the latest successful fetch per URL: ``url``, ``fetched_at``, ``fetch_id`` and the given columns."""
    latest_fetch = F.max(F.struct("fetched_at", "fetch_id", *columns))
    return (
        pages.where(is_successful())
        .groupBy("url")
        .agg(latest_fetch.alias("latest"))
        .select("url", "latest.*")
    )


def summarize_fetches(pages: DataFrame) -> DataFrame:
    """Return each URL's ``fetches`` and ``failures`` counts, and its latest successful fetch, if any."""
    summary = pages.groupBy("url").agg(
        F.count("*").alias("fetches"),
        (F.count("*") - F.count_if(is_successful())).alias("failures"),
        F.max(F.when(is_successful(), F.struct("fetched_at", "fetch_id"))).alias(
            "latest"
        ),
    )
    return summary.select(
        "url", "fetches", "failures", "latest.fetch_id", "latest.fetched_at"
    )


def get_pending_urls(requested_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct requested URLs that have no terminal status yet, with the number of ``attempts`` so far."""
    fetches = pages.select("url", F.lit(False).alias("wanted"), "status")
    url_records = fetches.unionByName(
        requested_urls.select("url", F.lit(True).alias("wanted")),
        allowMissingColumns=True,
    )
    url_states = url_records.groupBy("url").agg(
        (F.bool_or("wanted") & (F.count_if(is_terminal_status()) == 0)).alias("open"),
        F.count_if(~F.col("wanted")).alias("attempts"),
    )
    return url_states.where("open").select("url", "attempts")


def with_html(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Join the selected fetches to their ``html`` from the page table."""
    bodies = pages.where(is_successful()).select("fetch_id", "html")
    if leaves_cores_idle(bodies):
        # Parsing is CPU-heavy even for small inputs: keep one task per core where Spark would coalesce to one.
        return join_large_payload(
            fetches, bodies.repartition(get_parallelism(pages), "fetch_id"), "fetch_id"
        ).coalesce(get_parallelism(pages))
    return join_large_payload(fetches, bodies, "fetch_id")


def parse(
    pages: DataFrame, read: Callable[[HtmlPage], object], result_type: str
) -> DataFrame:
    """Replace ``html`` with ``parsed``, the result of applying ``read`` to the page at ``url``, as the given SQL type."""
    prefer_small_batches(pages.sparkSession)
    data_type = DataType.fromDDL(result_type)
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    schema = StructType([*passthrough_fields, StructField("parsed", data_type)])
    return pages.mapInArrow(
        partial(_parse_batches, read, to_arrow_type(data_type)), schema
    )


def _parse_batches(
    read: Callable[[HtmlPage], object],
    arrow_type: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield small result batches regardless of input size, since parsed objects use more memory than their HTML."""
    for batch in batches:
        passthrough = batch.drop_columns(["html"])
        results = []
        char_count = 0
        for row_count, (url, body) in enumerate(zip(batch["url"], batch["html"]), 1):
            results.append(read(HtmlPage(url.as_py(), html := body.as_py())))
            char_count += len(html or "")
            if char_count >= MAX_CHARS_PER_BATCH or row_count == len(batch):
                yield passthrough[row_count - len(results) : row_count].append_column(
                    "parsed", pa.array(results, arrow_type)
                )
                results, char_count = [], 0
