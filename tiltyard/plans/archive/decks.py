"""Queries and jobs over the archive's decklists and their cards."""

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators import cards, decklists
from tiltyard.operators.decklists import Selection
from tiltyard.plans.run import JobRun
from tiltyard.sinks.formats import BucketedFiles, compute_bucket_count
from tiltyard.sources.tables import read_table

SCOUTING_FILES = BucketedFiles(("player",), "parquet")


def decklist_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each distinct combination of player, hero and decklist with the last tournament it appeared in.

    Entries without a URL are kept. Writes the CSV ``decklists``.
    """
    with JobRun(spark, "decklist_catalogue", data_dir, output_dir) as run:
        entries = decklists.archive_entries(run.read("match_log"))
        catalogue = run.store(
            "catalogue",
            decklists.build_decklist_catalogue(entries).drop("first_position"),
        )
        run.export("decklists", catalogue.withColumnRenamed("player", "player_name"))
    return catalogue


def decklist_filter(
    spark: SparkSession,
    data_dir: str,
    tournaments: Selection = None,
    heroes: Selection = None,
    season: str | None = None,
) -> DataFrame:
    """Filter published decklists by tournament, hero and season. Omitted filters match everything."""
    filtered = decklists.filter_decklists(
        _build_published_catalogue(read_table(spark, data_dir, "match_log")),
        tournaments,
        heroes,
        season,
    )
    return filtered.select("player", "hero", "tournament")


def decklist_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournament, hero and player facets for browsing published decklists."""
    return decklists.count_facets(
        _build_published_catalogue(read_table(spark, data_dir, "match_log"))
    )


def first_decklist(
    spark: SparkSession,
    data_dir: str,
    tournaments: Selection = None,
    heroes: Selection = None,
    season: str | None = None,
) -> DataFrame:
    """Return each player's first published decklist that matches the filters, with the length of the stored deck."""
    filtered = decklists.filter_decklists(
        _build_published_catalogue(read_table(spark, data_dir, "match_log")),
        tournaments,
        heroes,
        season,
    )
    deck_lengths = decklists.deck_lengths(read_table(spark, data_dir, "deck_lists"))
    return decklists.with_card_lines(decklists.first_per_player(filtered), deck_lengths)


def deck_scouting_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tournaments: Selection = None,
    heroes: Selection = None,
    season: str | None = None,
) -> DataFrame:
    """List the cards in each player's first deck that matches the filters, with how common each card is for the hero.

    Omitted filters match everything. Writes ``scouted_decks``, which ``read_scouted_deck`` queries by player.
    """
    filters = {"tournaments": tournaments, "heroes": heroes, "season": season}
    with JobRun(spark, "deck_scouting", data_dir, output_dir, **filters) as run:
        first_decks = decklists.first_per_player(
            decklists.filter_decklists(
                _build_published_catalogue(run.read("match_log")), **filters
            )
        )
        card_lines = run.store_result(
            "steps/cards",
            cards.scouted_cards,
            run.store("picks", first_decks),
            run.read("deck_lists"),
        )
        run.export(
            "scouted_decks",
            card_lines,
            SCOUTING_FILES.writer(compute_bucket_count(run.input_bytes("deck_lists"))),
        )
    return card_lines


def read_scouted_deck(spark: SparkSession, output_dir: str, player: str) -> DataFrame:
    """Read one player's cards from the output of ``deck_scouting_job``."""
    return SCOUTING_FILES.fetch(spark, f"{output_dir}/scouted_decks", player)


def deck_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards added, removed or changed in quantity between a player's successive decks for the same hero."""
    return cards.revisions(
        read_table(spark, data_dir, "match_log"),
        read_table(spark, data_dir, "deck_lists"),
    )


def card_usage_by_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each hero's decks include each card, and in how many copies."""
    return cards.card_usage(
        read_table(spark, data_dir, "match_log"),
        read_table(spark, data_dir, "deck_lists"),
    )


def card_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-over-month changes in card usage for each hero."""
    return cards.card_trend(
        read_table(spark, data_dir, "match_log"),
        read_table(spark, data_dir, "deck_lists"),
    )


def hero_pitch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of pitch (resource) values in each hero's main decks."""
    return cards.pitch_profile(
        read_table(spark, data_dir, "match_log"),
        read_table(spark, data_dir, "deck_lists"),
    )


def card_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's win rate with and without each card, to guide deck building."""
    return cards.card_win_rates(
        read_table(spark, data_dir, "match_log"),
        read_table(spark, data_dir, "deck_lists"),
    )


def _build_published_catalogue(match_log: DataFrame) -> DataFrame:
    return decklists.build_decklist_catalogue(
        decklists.filter_published(decklists.archive_entries(match_log))
    )
