"""Test that Python workers parse pages in small batches, regardless of partition size."""

import pytest

from tiltyard.cli import discover_jobs
from tiltyard.operators import pages
from tiltyard.operators.batches import ARROW_BATCH_SETTING


@pytest.fixture
def unset_batch_size(spark):
    spark.conf.unset(ARROW_BATCH_SETTING)
    yield
    spark.conf.unset(ARROW_BATCH_SETTING)


def test_parse_limits_pages_in_memory_with_large_arrow_batches(spark, unset_batch_size):
    class InstanceCounter(list):
        alive = 0

        def __init__(self, page):
            InstanceCounter.alive += 1
            super().__init__([int(page.url), InstanceCounter.alive])

        def __del__(self):
            InstanceCounter.alive -= 1

    spark.conf.set(ARROW_BATCH_SETTING, "64m")
    pages_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS url", "repeat('x', 100000) AS html"
    )

    parsed = pages.parse(pages_df, InstanceCounter, "array<int>").collect()

    assert [(row.url, row.parsed[0]) for row in parsed] == [
        (str(i), i) for i in range(200)
    ]
    assert max(row.parsed[1] for row in parsed) == 11
    assert spark.conf.get(ARROW_BATCH_SETTING) == "64m"


@pytest.mark.parametrize(
    "name",
    [
        "extract_deck_cards",
        "tournament_files_job",
        "tournament_refresh_job",
        "crawl_frontier",
        "player_files_job",
        "tournament_comparison_job",
        "rejected_match_rows",
        "calendar_to_matchups",
        "decklist_lookup_job",
        "archive_crawl",
        "tournament_results_job",
        "result_change_history",
    ],
)
def test_job_sets_small_arrow_batch_size_before_parsing(
    spark, awkward, unset_batch_size, monkeypatch, name
):
    class ParsingStarted(Exception):
        pass

    def stop_at_parsing(df, *_):
        assert "html" in df.columns
        raise ParsingStarted(df.sparkSession.conf.get(ARROW_BATCH_SETTING))

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", stop_at_parsing)
    with pytest.raises(ParsingStarted, match="^3m$"):
        discover_jobs()[name](spark, awkward)
