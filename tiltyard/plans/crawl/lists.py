"""Jobs that aggregate and compare the tournaments within each link list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import deck_pages, decklists, matrices, ranking, stats
from tiltyard.operators import matches as m
from tiltyard.operators.skew import HotKeys
from tiltyard.plans.crawl.loading import TOURNAMENT_KEY, load_as_listed
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers
from tiltyard.sinks.formats import write_parquet

PER_LIST = ["list_id"]
MIN_COMPARED_TOURNAMENTS = 2
# The join fans each listing out to all of its tournament's statistics, so a few listings are enough to fill a task.
LISTINGS_PER_SHARD = 100


def tournament_comparison_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Compare heroes across the tournaments of each link list by win rate, matches and wins.

    Writes the combined hero statistics and one matrix per metric, and returns the three matrices in long
    format. A list needs at least two lines that load matches; shorter lists are reported and skipped.
    """
    with JobRun(spark, "tournament_comparison", data_dir, output_dir, site=site) as run:
        listed = load_as_listed(run, site)
        list_sizes = run.store(
            "steps/list_sizes", listed.list_sizes(run.read("link_lists"))
        )
        is_comparable = F.col("loaded_tournaments") >= MIN_COMPARED_TOURNAMENTS
        run.export("reports/short_lists", list_sizes.filter(~is_comparable))

        lines = listed.loaded_lines.join(
            list_sizes.filter(is_comparable), PER_LIST, "left_semi"
        )
        lines = run.store("steps/compared_lines", lines)
        hero_stats = stats.hero_stats(listed.matches, TOURNAMENT_KEY)
        combined_stats = run.store(
            "steps/hero_stats", _find_hot_tournaments(lines).join(lines, hero_stats)
        )
        export_df = headers.with_headers(
            combined_stats, headers.HERO_STATS, *PER_LIST, *TOURNAMENT_KEY
        )
        run.export("combined_hero_stats", export_df)

        grid = run.store_result(
            "comparison", matrices.hero_tournament_grid, combined_stats, PER_LIST
        )
        for metric in matrices.COMPARISON_METRICS:
            run.export(
                f"{metric}_matrix",
                matrices.pivot_by_hero(grid, [*PER_LIST, "tournament"], "hero", metric),
            )
    return grid


def tournament_aggregate_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
    min_matches: int = matrices.DEFAULT_MIN_MATCHES,
) -> DataFrame:
    """Aggregate the tournaments of each link list into hero, matchup and player statistics.

    A tournament listed twice counts twice. Also writes the combined matches, the matchup matrix and the top
    players, and returns the hero statistics with each list's summary counts.
    """
    with JobRun(
        spark,
        "tournament_aggregate",
        data_dir,
        output_dir,
        site=site,
        min_matches=min_matches,
    ) as run:
        listed = load_as_listed(run, site)
        list_sizes = listed.list_sizes(run.read("link_lists"))
        run.export(
            "reports/empty_lists",
            list_sizes.filter("loaded_tournaments = 0").select(PER_LIST),
        )
        listings = run.store("steps/listings", listed.listings)
        hot_keys = _find_hot_tournaments(listings)

        def weight_by_listing_count(records: DataFrame) -> DataFrame:
            weighted_cols = {
                name: F.col(name) * F.col("times") for name in ("wins", "losses")
            }
            return hot_keys.join(listings, records).withColumns(weighted_cols)

        results = m.match_results(hot_keys.join(listed.loaded_lines, listed.matches))
        run.export(
            "matches",
            headers.with_headers(
                results, headers.MATCH_RESULTS, *PER_LIST, *TOURNAMENT_KEY
            ),
        )

        matchup_records = weight_by_listing_count(
            stats.hero_matchups(listed.matches, ["tournament_url"])
        )
        matchups = run.store(
            "steps/hero_matchups",
            stats.merge_records(matchup_records, [*PER_LIST, *stats.MATCHUP_KEY]),
        )
        hero_stats = stats.merge_records(matchups, [*PER_LIST, "hero"])
        run.export(
            "hero_matchups",
            headers.with_headers(matchups, headers.HERO_MATCHUPS, *PER_LIST),
        )
        run.export(
            "hero_stats",
            headers.with_headers(hero_stats, headers.HERO_STATS, *PER_LIST),
        )
        run.export(
            "matchup_matrix",
            matrices.build_matchup_matrix(matchups, PER_LIST, min_matches),
        )

        player_records = weight_by_listing_count(
            stats.compute_player_hero_records(listed.matches, ["tournament_url"])
        )
        player_stats = run.store(
            "steps/player_stats", stats.compute_player_totals(player_records, PER_LIST)
        )
        top_players = ranking.top_players(player_stats, PER_LIST)
        run.export(
            "player_stats",
            headers.with_headers(player_stats, headers.PLAYER_STATS, *PER_LIST),
        )
        run.export(
            "top_players",
            headers.with_headers(
                top_players,
                headers.to_leaderboard_layout(headers.PLAYER_STATS),
                *PER_LIST,
            ),
        )

        totals = (
            list_sizes.select(*PER_LIST, "match_count")
            .join(
                player_stats.groupBy(PER_LIST).agg(
                    F.count("*").alias("unique_players")
                ),
                PER_LIST,
            )
            .join(
                hero_stats.groupBy(PER_LIST).agg(F.count("*").alias("unique_heroes")),
                PER_LIST,
            )
        )
        return hero_stats.join(run.store("summary", totals), PER_LIST)


def decklist_lookup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Return each player's first decklist within each link list, with its cards.

    Writes each list's ``catalogue`` and the selected ``decks`` by section, and reports the decks whose page
    is missing or was rejected. Only the selected decks are parsed.
    """
    with JobRun(spark, "decklist_lookup", data_dir, output_dir, site=site) as run:
        listed = load_as_listed(run, site)
        listings = run.store("steps/listings", listed.listings)
        position = F.struct("round_num", "row_idx", "side")
        player_rows = decklists.filter_published(
            m.explode_sides(listed.matches)
        ).withColumn("position", position)
        # If a tournament is listed more than once, only its first and last lines can hold a first or last entry.
        entries = (
            _find_hot_tournaments(listings)
            .join(
                listings,
                decklists.build_decklist_catalogue(player_rows, ["tournament_url"]),
            )
            .withColumn(
                "line_no",
                F.explode(F.array_distinct(F.array("first_line", "last_line"))),
            )
            .withColumn("position", F.struct("line_no", "first_position"))
        )
        catalogue = run.store(
            "steps/catalogue", decklists.build_decklist_catalogue(entries, PER_LIST)
        )
        run.export(
            "catalogue", headers.with_headers(catalogue, headers.DECKLISTS, *PER_LIST)
        )

        first_decklists = run.store(
            "steps/chosen", decklists.first_per_player(catalogue, PER_LIST)
        )
        decks = run.store(
            "steps/parsed_decks",
            deck_pages.parse_decks(run.read("deck_pages"), first_decklists),
        )
        run.export("decks", deck_pages.filter_valid_decks(decks), write_parquet)
        run.export(
            "reports/unreadable_decks",
            deck_pages.find_unreadable_decks(decks, first_decklists),
        )

    deck_cards = deck_pages.filter_valid_decks(decks).withColumn(
        "cards", deck_pages.flatten_sections(F.col("sections"))["card"]
    )
    joined_df = first_decklists.join(deck_cards.hint("merge"), "decklist_url", "left")
    return joined_df.select(
        *first_decklists.columns, F.coalesce("cards", F.array()).alias("cards")
    )


def _find_hot_tournaments(listings: DataFrame) -> HotKeys:
    return HotKeys.of(listings, ["tournament_url"], LISTINGS_PER_SHARD)
