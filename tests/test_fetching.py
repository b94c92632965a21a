"""Test the crawler against stubbed HTTP responses, without network access."""

import io
from datetime import date
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import unquote
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    SITE,
    fetch,
    results_link,
    row_html,
    seat_html,
    write_file,
    write_tables,
)
from tiltyard.plans.crawl import calendars, fetching
from tiltyard.sources.site import HttpFetcher


def make_stub_fetcher(responses: dict) -> HttpFetcher:
    """Build a fetcher that maps each URL to an HTML body, an HTTP error status, or None for a timeout."""

    def open_url(request, timeout):
        response = responses.get(unquote(request.full_url.encode("ascii")), 404)
        if response is None:
            raise TimeoutError
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "refused", Message(), None)
        return addinfourl(
            io.BytesIO(response.encode()), Message(), request.full_url, 200
        )

    return HttpFetcher(connections=2, attempts=2, pause_seconds=0, open_url=open_url)


def test_retries_only_transient_failures(spark):
    responses = {
        f"{SITE}/été/": "<p>été</p>",
        f"{SITE}/busy/": 429,
        f"{SITE}/down/": 503,
        f"{SITE}/slow/": None,
        f"{SITE}/gone/": 404,
    }
    attempts = make_stub_fetcher(responses)(
        spark.createDataFrame([(url,) for url in responses], "url string")
    ).collect()
    assert sorted(
        (row.url.removeprefix(SITE), row.status, row.html) for row in attempts
    ) == [
        *[("/busy/", 429, None)] * 2,
        *[("/down/", 503, None)] * 2,
        ("/gone/", 404, None),
        *[("/slow/", None, None)] * 2,
        ("/été/", 200, "<p>été</p>"),
    ]


def test_interrupted_crawl_resumes_without_refetching_completed_pages(
    spark, awkward, tmp_path
):
    cup_url = results_link("cup")
    responses = {
        url: page["html"]
        for url, page in plain.current_pages(awkward, "event_pages").items()
    }
    responses |= {
        f"{cup_url}{n}/": row_html(
            seat_html("Ann", "Ash", True, f"/d/{n}/"),
            seat_html("Bob", "Birch", False, ".evil.example/"),
        )
        for n in (1, 3, 7)
    }
    data_dir = write_tables(
        tmp_path,
        link_lists=[{"list_id": 1, "body": f"{cup_url}\n{cup_url[:-1]}\nnonsense"}],
    )
    output_dir = str(tmp_path / "pages")
    fetchers = [make_stub_fetcher(responses | {f"{cup_url}3/": 503})]

    with pytest.raises(IndexError):
        fetching.fetch_site_pages(
            spark, data_dir, output_dir, fetcher=lambda urls_df: fetchers.pop()(urls_df)
        )
    summary = collect_rows(
        fetching.fetch_site_pages(
            spark, data_dir, output_dir, fetcher=make_stub_fetcher(responses)
        )
    )

    fetch_counts = {
        row["url"]: row["fetches"]
        for row in summary
        if row["page_table"] != "event_pages"
    }
    assert fetch_counts == {
        f"{cup_url}{n}/": 3 if n == 3 else 1 for n in range(1, 7)
    } | {f"{SITE}/d/1/": 1, f"{SITE}/d/3/": 1}
    assert_same_rows(
        calendars.tournament_cards(spark, output_dir), plain.tournament_cards(awkward)
    )


def test_refetches_stale_pages_in_batches(spark, tmp_path):
    cup_url = results_link("cup")
    minutes_per_year = 365 * 24 * 60
    existing_pages = [
        fetch(1, f"{cup_url}1/", ""),
        fetch(2, f"{cup_url}2/", None, 404),
        fetch(3, f"{cup_url}3/", "", minute=minutes_per_year),
    ]
    write_file(
        tmp_path / "round_pages.parquet/batch-000000/part.parquet",
        "round_pages",
        existing_pages,
    )
    write_file(
        tmp_path / "link_lists.parquet", "link_lists", [{"list_id": 1, "body": cup_url}]
    )
    options = {
        "stale_before": date(2025, 1, 1),
        "pages_per_batch": 1,
        "fetcher": make_stub_fetcher({}),
    }

    summary_df = fetching.fetch_site_pages(
        spark, str(tmp_path), str(tmp_path), **options
    )

    fetch_counts_df = summary_df.filter("page_table = 'round_pages'").select(
        "url", "fetches"
    )
    assert dict(fetch_counts_df.collect()) == {
        f"{cup_url}1/": 2,
        f"{cup_url}2/": 2,
        f"{cup_url}3/": 1,
    }
    assert len(list((tmp_path / "round_pages.parquet").iterdir())) == 3


def test_splits_sorted_urls_into_fixed_size_batches(spark, tmp_path):
    urls = [f"{SITE}/d/{i:02d}/" for i in range(14)]
    tables = fetching.PageTables(
        spark, str(tmp_path), SITE, make_stub_fetcher({}), None, pages_per_batch=5
    )

    tables.fetch(
        "deck_pages",
        spark.createDataFrame([(url,) for url in reversed(urls)], "url string"),
    )

    batches = sorted((tmp_path / "deck_pages.parquet").glob("batch-*"))
    assert [sorted(pq.read_table(batch)["url"].to_pylist()) for batch in batches] == [
        urls[:5],
        urls[5:10],
        urls[10:],
    ]
