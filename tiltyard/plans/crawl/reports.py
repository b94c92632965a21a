"""Jobs that produce the result files of every listed tournament."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import DEFAULT_AS_OF
from tiltyard.functions.text import file_key
from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import matrices, ranking, rounds
from tiltyard.plans.crawl.loading import (
    TOURNAMENT_KEY,
    load_as_listed,
    load_until_cutoff,
    load_valid_tournaments,
)
from tiltyard.plans.crawl.result_tables import ResultTables, export_results
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers
from tiltyard.sinks.formats import BucketedFiles, compute_bucket_count, write_json

FILE_KEY = {"file_key": "File Key"}
PERSONAL_FILES = BucketedFiles(
    (headers.SCOPE_HEADERS["tournament_url"], FILE_KEY["file_key"]), "csv"
)


def tournament_results_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
    empty_rounds: int = rounds.DEFAULT_MAX_EMPTY_ROUNDS,
) -> DataFrame:
    """Build the five result tables and the decklists of every tournament from its link and round pages.

    Writes them as CSV, with columns identifying the tournament, and returns the hero statistics.
    """
    with JobRun(
        spark,
        "tournament_results",
        data_dir,
        output_dir,
        site=site,
        empty_rounds=empty_rounds,
    ) as run:
        matches, _ = load_until_cutoff(
            run, load_valid_tournaments(run, site), site, empty_rounds
        )
        return export_results(run, matches).hero_stats


def player_files_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
    folders: int | None = None,
) -> DataFrame:
    """Build a match history per player and a matchup file per hero from links and round pages.

    This is the legacy file format: loading stops at the first empty round, there are no decklists, and deck
    link text stays in the hero name. Use ``read_player_file`` or ``read_hero_file`` to read a single file.
    Returns the rows of all player files.
    """
    with JobRun(
        spark, "player_files", data_dir, output_dir, site=site, folders=folders
    ) as run:
        matches, _ = load_until_cutoff(
            run,
            load_valid_tournaments(run, site),
            site,
            empty_rounds=1,
            keep_link_text=True,
        )
        tables = ResultTables.of(run, matches, ["tournament_url"])
        folders = folders or compute_bucket_count(run.input_bytes("round_pages"))
        derived_cols = {
            "file_key": file_key(F.col("player")),
            "player_hero": F.col("hero"),
        }
        histories = tables.player_details.withColumns(derived_cols)
        matchups = tables.hero_matchups.withColumn("file_key", file_key(F.col("hero")))

        def with_legacy_headers(df: DataFrame, layout: headers.Layout) -> DataFrame:
            return headers.with_headers(
                df, headers.to_legacy_layout(layout), "tournament_url"
            )

        run.export(
            "match_results",
            with_legacy_headers(tables.match_results, headers.MATCH_RESULTS),
        )
        run.export(
            "player_stats",
            with_legacy_headers(tables.player_stats, headers.PLAYER_STATS),
        )
        run.export(
            "hero_stats", with_legacy_headers(tables.hero_stats, headers.HERO_STATS)
        )
        run.export(
            "hero_matchups",
            with_legacy_headers(matchups, headers.HERO_MATCHUPS | FILE_KEY),
            PERSONAL_FILES.writer(folders),
        )
        run.export(
            "player_details",
            with_legacy_headers(histories, headers.PLAYER_FILE | FILE_KEY),
            PERSONAL_FILES.writer(folders),
        )
    key_cols = ["tournament_url", "round", "row_idx", "side"]
    return histories.select(
        *key_cols,
        "file_key",
        "player",
        "player_hero",
        "opponent",
        "opponent_hero",
        "result",
    )


def read_player_file(
    spark: SparkSession, output_dir: str, tournament_url: str, key: str
) -> DataFrame:
    """Read the match history that ``player_files_job`` wrote for a player's file key."""
    return PERSONAL_FILES.fetch(
        spark, f"{output_dir}/player_details", tournament_url, key
    )


def read_hero_file(
    spark: SparkSession, output_dir: str, tournament_url: str, key: str
) -> DataFrame:
    """Read the matchups that ``player_files_job`` wrote for a hero's file key."""
    return PERSONAL_FILES.fetch(
        spark, f"{output_dir}/hero_matchups", tournament_url, key
    )


def tournament_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
    as_of: date = DEFAULT_AS_OF,
    min_matches: int = matrices.DEFAULT_MIN_MATCHES,
) -> DataFrame:
    """Write the hero ranking, matchup matrix and top players of every listed tournament, and a dated JSON export.

    Returns one summary row per tournament with at least one loaded match.
    """
    settings = {"site": site, "as_of": as_of, "min_matches": min_matches}
    with JobRun(spark, "tournament_report", data_dir, output_dir, **settings) as run:
        matches = load_as_listed(run, site).matches
        tables = ResultTables.of(run, matches, TOURNAMENT_KEY)
        # Materialize the hero and player statistics: several outputs use them, and each would repeat their shuffles.
        ranked_df = ranking.with_row_number(
            tables.hero_stats, ranking.leaderboard_order("hero"), TOURNAMENT_KEY
        )
        heroes = run.store("steps/ranked_heroes", ranked_df)
        tables = replace(
            tables,
            hero_stats=heroes,
            player_stats=run.store("steps/player_stats", tables.player_stats),
        )
        for name, df in tables.files():
            run.export(f"tournament_data_{as_of:%Y%m%d}/{name}", df, write_json)

        players = run.store(
            "steps/top_players",
            ranking.top_players(tables.player_stats, TOURNAMENT_KEY),
        )
        run.export(
            "hero_ranking",
            headers.with_headers(
                heroes,
                headers.to_leaderboard_layout(headers.HERO_STATS),
                *TOURNAMENT_KEY,
            ),
        )
        run.export(
            "top_players",
            headers.with_headers(
                players,
                headers.to_leaderboard_layout(headers.PLAYER_STATS),
                *TOURNAMENT_KEY,
            ),
        )
        run.export(
            "matchup_matrix",
            matrices.build_matchup_matrix(
                tables.hero_matchups, TOURNAMENT_KEY, min_matches
            ),
        )
    return _build_report_summary(
        matches,
        heroes,
        players,
        matrices.filter_frequent_matchups(tables.hero_matchups, min_matches),
    )


def _build_report_summary(
    matches: DataFrame, heroes: DataFrame, players: DataFrame, matrix_cells: DataFrame
) -> DataFrame:
    """Return one row per tournament, even if all its matches are undecided and it has no heroes to rank."""
    key_cols = list(TOURNAMENT_KEY)
    summary = (
        matches.groupBy(key_cols)
        .agg(F.count("*").alias("match_count"))
        .join(
            ranking.collect_ranked_names(heroes, "hero", key_cols, "hero_order"),
            key_cols,
            "left",
        )
        .join(
            ranking.collect_ranked_names(players, "player", key_cols, "top_players"),
            key_cols,
            "left",
        )
        .join(matrix_cells.groupBy(key_cols).count(), key_cols, "left")
    )
    return summary.selectExpr(
        *key_cols,
        "match_count",
        "coalesce(hero_order, array()) AS hero_order",
        "coalesce(top_players, array()) AS top_players",
        "coalesce(count, 0) AS matrix_cells",
    )
