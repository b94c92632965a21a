"""Fetch pages from the live site on the executors."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A fetcher takes a DataFrame with a ``url`` column and returns one row per request attempt.
Fetcher = Callable[[DataFrame], DataFrame]
ATTEMPTS_SCHEMA = "url string, fetched_at timestamp, status int, html string"

USER_AGENT = "tiltyard (tournament statistics)"
HTTP_TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches pages with limited concurrency, throttling requests and retrying with exponential backoff.

    The number of connections is based on the load the site can handle, not on the size of the cluster.
    """

    connections: int = 5
    attempts: int = 3
    timeout_seconds: float = 10.0
    pause_seconds: float = 0.5
    open_url: Callable = urlopen

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(ATTEMPTS_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    yield pa.RecordBatch.from_pylist(list(self._try(url)), arrow_schema)

        return (
            urls_df.select("url")
            .repartition(self.connections, "url")
            .mapInArrow(fetch_batches, schema)
        )

    def _try(self, url: str) -> Iterator[dict]:
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * 2**attempt)
            status, html = self._request(url)
            yield {
                "url": url,
                "fetched_at": datetime.now(UTC),
                "status": status,
                "html": html,
            }
            if (
                status is not None
                and status != HTTP_TOO_MANY_REQUESTS
                and status < MIN_SERVER_ERROR_STATUS
            ):
                return

    def _request(self, url: str) -> tuple[int | None, str | None]:
        request = Request(
            quote(url, safe=_URL_SAFE_CHARS), headers={"User-Agent": USER_AGENT}
        )
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                )
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, LookupError):
            return None, None
