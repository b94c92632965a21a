"""The five result tables derived from a set of matches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiltyard.operators import matches as m
from tiltyard.operators import stats
from tiltyard.plans.crawl.loading import TOURNAMENT_KEY
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers


@dataclass(frozen=True)
class ResultTables:
    """Result tables for matches grouped by the ``by`` columns, such as the tournament key."""

    by: Sequence[str]
    match_results: DataFrame
    player_stats: DataFrame
    hero_stats: DataFrame
    hero_matchups: DataFrame
    player_details: DataFrame

    @classmethod
    def of(
        cls, run: JobRun, matches: DataFrame, group_cols: Sequence[str]
    ) -> "ResultTables":
        """Build the tables. The matchups are materialized, and the hero statistics are aggregated from them."""
        matchups = run.store(
            "steps/hero_matchups", stats.hero_matchups(matches, group_cols)
        )
        return cls(
            by=group_cols,
            match_results=m.match_results(matches),
            player_stats=stats.player_stats(matches, group_cols),
            hero_stats=stats.merge_records(matchups, [*group_cols, "hero"]),
            hero_matchups=matchups,
            player_details=m.player_details(matches),
        )

    def layouts(self) -> list[tuple[str, DataFrame, headers.Layout]]:
        """Return the file name, DataFrame and column layout of each table."""
        return [
            ("1_match_results", self.match_results, headers.MATCH_RESULTS),
            ("2_player_stats", self.player_stats, headers.PLAYER_STATS),
            ("3_hero_stats", self.hero_stats, headers.HERO_STATS),
            ("4_hero_matchups", self.hero_matchups, headers.HERO_MATCHUPS),
            ("5_player_details", self.player_details, headers.PLAYER_DETAILS),
        ]

    def files(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield each table's file name and its DataFrame with the export headers applied."""
        return (
            (name, headers.with_headers(df, layout, *self.by))
            for name, df, layout in self.layouts()
        )


def get_decklist_entries(matches: DataFrame) -> DataFrame:
    """Return each tournament's distinct combinations of player, hero and decklist URL (if published)."""
    select_exprs = [
        "player AS player_name",
        "hero",
        "decklist_url",
        "tournament",
        "tournament_url",
    ]
    return m.explode_sides(matches).selectExpr(*select_exprs).distinct()


def export_results(run: JobRun, matches: DataFrame) -> ResultTables:
    """Write the five tables and the distinct decklist entries of every tournament as CSV."""
    run.export("decklists", get_decklist_entries(matches))
    tables = ResultTables.of(run, matches, TOURNAMENT_KEY)
    for name, df in tables.files():
        run.export(name, df)
    return tables
