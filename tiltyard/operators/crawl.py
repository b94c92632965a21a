"""Compute the crawl frontier and detect changes between fetches of the same page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.functions import urls
from tiltyard.operators import pages, rounds
from tiltyard.operators.matches import DECK_COLUMNS, MATCH_FIELDS
from tiltyard.operators.skew import HotKeys, with_history
from tiltyard.sinks.scratch import materialize


def round_urls(tournaments: DataFrame, last_round: Column) -> DataFrame:
    """Generate a ``url`` for each round up to ``last_round`` plus the empty-round limit, capped at ``MAX_ROUND``."""
    max_round = F.least(
        F.coalesce(last_round, F.lit(0)) + rounds.DEFAULT_MAX_EMPTY_ROUNDS,
        F.lit(urls.MAX_ROUND),
    )
    round_keys = tournaments.select(
        "tournament_url", F.explode(F.sequence(F.lit(1), max_round)).alias("round_num")
    )
    return round_keys.withColumn("url", urls.round_url(*map(F.col, rounds.ROUND_KEY)))


def deck_urls(matches: DataFrame) -> DataFrame:
    """Return the ``url`` of every deck linked from the matches, including duplicates."""
    return matches.select(F.explode(F.array(*DECK_COLUMNS)).alias("url")).filter(
        "url IS NOT NULL"
    )


def frontier(
    tournaments: DataFrame, round_pages: DataFrame, deck_pages: DataFrame, site: str
) -> DataFrame:
    """Return the round and deck URLs that are still pending for the given tournaments."""
    result_rows = rounds.extract_result_rows(round_pages, site, tournaments)
    matches = materialize(
        rounds.matches(result_rows).select(*rounds.ROUND_KEY, *DECK_COLUMNS)
    )
    match_counts = rounds.count_matches_per_round(matches)
    pending_rounds = pages.get_pending_urls(
        round_urls(
            rounds.compute_coverage(tournaments, match_counts), F.col("last_round")
        ),
        round_pages,
    )
    pending_decks = pages.get_pending_urls(
        deck_urls(rounds.filter_before_cutoff(matches, match_counts)), deck_pages
    )
    return pending_rounds.selectExpr("'round' AS kind", "*").unionByName(
        pending_decks.selectExpr("'deck' AS kind", "*")
    )


def parse_old_and_new_rounds(
    tournaments: DataFrame, round_pages: DataFrame, since: Column, site: str
) -> DataFrame:
    """Parse each round's latest successful fetch before ``since`` (``is_old``) and overall (``is_new``).

    Each fetch is parsed once and gets a ``match_count`` and a ``digest`` of its matches (null if there are none).
    """
    fetches = rounds.filter_round_pages(round_pages).filter(pages.is_successful())
    sort_key = F.struct("fetched_at", "fetch_id")
    latest_fetch_ids = fetches.groupBy("url").agg(
        F.max(F.when(F.col("fetched_at") < since, sort_key))["fetch_id"].alias("old"),
        F.max(sort_key)["fetch_id"].alias("new"),
    )
    fetches_to_parse = (
        rounds.with_round_key(latest_fetch_ids)
        .join(tournaments, "tournament_url")
        .withColumn(
            "fetch_id",
            F.explode(F.array_distinct(F.array_compact(F.array("old", "new")))),
        )
        .withColumns(
            {"is_old": F.expr("fetch_id <=> old"), "is_new": F.expr("fetch_id = new")}
        )
    )
    parsed = rounds.parse_rounds(
        pages.with_html(fetches_to_parse.drop("old", "new"), round_pages), site
    )
    valid_rows = F.filter("rows", lambda row: row["reason"].isNull())
    digest = F.when(F.size(valid_rows) > 0, F.sha2(F.to_json(valid_rows), 256))
    return parsed.withColumns(
        {"match_count": F.size(valid_rows).cast("bigint"), "digest": digest}
    )


def get_reachable_rounds(parsed_rounds: DataFrame) -> DataFrame:
    """Return the match count and digest of non-empty rounds before the crawl cutoff. Expects one page per round."""
    nonempty_rounds = parsed_rounds.filter("match_count > 0").select(
        *rounds.ROUND_KEY, "match_count", "digest"
    )
    return rounds.with_longest_gap(nonempty_rounds).filter(rounds.is_before_cutoff())


def round_states(
    tournaments: DataFrame, versions: DataFrame, round_pages: DataFrame, since: Column
) -> DataFrame:
    """Return old and new match counts per round to crawl, whether its matches ``changed`` and if a fetch is ``due``."""
    target_rounds = round_urls(
        rounds.compute_coverage(
            tournaments, get_reachable_rounds(versions.filter("is_new"))
        ),
        F.col("last_round"),
    )
    state = F.struct("match_count", "digest")
    state_aggs = [
        F.max(F.when(F.col(f"is_{version}"), state)).alias(version)
        for version in ("old", "new")
    ]
    states_by_url = versions.groupBy("url").agg(*state_aggs)
    terminal_fetch_counts = (
        round_pages.filter(pages.is_terminal_status() & (F.col("fetched_at") >= since))
        .groupBy("url")
        .count()
    )
    return (
        target_rounds.join(states_by_url, "url", "left")
        .join(terminal_fetch_counts, "url", "left")
        .selectExpr(
            *rounds.ROUND_KEY,
            "url",
            "coalesce(old.match_count, 0) AS old_match_count",
            "coalesce(new.match_count, 0) AS match_count",
            "NOT old.digest <=> new.digest AS changed",
            "count IS NULL AS due",
        )
    )


def result_changes(round_pages: DataFrame, site: str) -> DataFrame:
    """Return the matches that were added, removed or changed between consecutive successful fetches of a round.

    Only fetches whose HTML differs from an adjacent fetch are parsed. Each is parsed once, even if it is
    the later page of one comparison and the earlier page of the next.
    """
    fetches = rounds.filter_round_pages(round_pages).filter(pages.is_successful())
    digests = materialize(
        fetches.select("url", "fetched_at", "fetch_id", F.md5("html").alias("digest"))
    )
    fetch_history = with_history(
        digests,
        HotKeys.of(digests, ["url"]),
        instant="fetched_at",
        ties=["fetch_id"],
        previous={"earlier_id": "fetch_id", "earlier_digest": "digest"},
        totals={},
        strictly_earlier=False,
    )
    fetches_to_parse = (
        fetch_history.filter("earlier_id IS NOT NULL AND NOT digest <=> earlier_digest")
        .selectExpr(
            "url",
            "fetch_id AS later_id",
            "explode(array(earlier_id, fetch_id)) AS page_id",
        )
        .groupBy("url", F.col("page_id").alias("fetch_id"))
        .agg(F.collect_list("later_id").alias("later_ids"))
    )
    parsed = rounds.parse_rounds(
        pages.with_html(rounds.with_round_key(fetches_to_parse), round_pages), site
    )
    versions = rounds.matches(rounds.explode_result_rows(parsed)).withColumn(
        "later_id", F.explode("later_ids")
    )

    match_struct = F.struct(*MATCH_FIELDS)
    is_later = F.col("fetch_id") == F.col("later_id")
    version_pairs = versions.groupBy(*rounds.ROUND_KEY, "later_id", "row_idx").agg(
        F.max(F.when(~is_later, match_struct)).alias("old"),
        F.max(F.when(is_later, match_struct)).alias("new"),
    )
    return version_pairs.filter("NOT old <=> new").selectExpr(
        *rounds.ROUND_KEY,
        "later_id AS fetch_id",
        "row_idx",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.winner AS old_winner",
        "new.winner AS new_winner",
    )
