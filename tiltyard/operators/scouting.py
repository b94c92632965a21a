"""Opponent scouting statistics derived from the match archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.functions.text import name_match_key, extract_mark_sensitive_letters
from tiltyard.operators import matches as m
from tiltyard.operators.skew import HotKeys, join_skewed_lookup, with_history
from tiltyard.operators.stats import MATCHUP_KEY
from tiltyard.sinks.scratch import materialize

NAME_KEY = ["spelling", "other_scripts"]


def compute_head_to_head(match_log: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of players who have played each other; ``player_a`` sorts first."""
    matches = m.deduplicate_matches(
        m.filter_distinct_players(match_log), *m.NAME_COLUMNS, "played_at"
    ).withColumns(
        {
            "player_a": F.least("p1_name", "p2_name"),
            "player_b": F.greatest("p1_name", "p2_name"),
        }
    )
    return matches.groupBy("player_a", "player_b").agg(
        F.count("*").alias("meetings"),
        F.count_if(F.col("winner") == F.col("player_a")).alias("a_wins"),
        F.count_if(F.col("winner") == F.col("player_b")).alias("b_wins"),
        F.count_if(m.winning_side().isNull()).alias("undecided"),
        F.max("played_at").alias("last_played_at"),
    )


def build_entrant_histories(match_log: DataFrame) -> DataFrame:
    """Return each entrant's latest hero and win-loss record strictly before their first dated match in a tournament.

    This is an as-of join. Instead of joining each entry to all earlier matches, it computes running totals
    over each player's sides and selects the totals at their first match in the tournament.
    """

    def get_dated_sides(matches: DataFrame) -> DataFrame:
        return m.explode_sides(matches.filter("played_at IS NOT NULL")).filter(
            F.col("player") != m.BYE_PLAYER_NAME
        )

    histories = with_history(
        get_dated_sides(
            m.deduplicate_matches(
                match_log,
                "tournament_id",
                "played_at",
                *m.NAME_COLUMNS,
                *m.HERO_COLUMNS
            )
        ),
        HotKeys.of(get_dated_sides(match_log), ["player"]),
        instant="played_at",
        ties=["match_id", "side"],
        previous={"previous_hero": "hero"},
        totals={"prior_wins": "win", "prior_losses": "loss"},
        strictly_earlier=True,
    )
    snapshot = F.struct(
        F.col("played_at").alias("entered_at"),
        "hero",
        "previous_hero",
        "prior_wins",
        "prior_losses",
    )
    entry = F.min_by(snapshot, F.struct("played_at", "match_id", "side")).alias("entry")
    return (
        histories.groupBy("tournament_id", "player")
        .agg(entry)
        .select("tournament_id", "player", "entry.*")
    )


def hero_switches(histories: DataFrame) -> DataFrame:
    """Count entries per transition between known heroes, with each transition's ``share`` of its ``previous_hero``."""
    known_hero_entries = histories.filter(
        (F.col("previous_hero") != m.UNKNOWN_HERO) & (F.col("hero") != m.UNKNOWN_HERO)
    )
    transitions = known_hero_entries.groupBy("previous_hero", "hero").agg(
        F.count("*").alias("entries")
    )
    return transitions.withColumn(
        "share",
        F.col("entries") / F.sum("entries").over(Window.partitionBy("previous_hero")),
    )


def compare_matchups_to_field(match_log: DataFrame) -> DataFrame:
    """Compare each player's wins against each hero with the wins expected from other players in the same matchups."""
    eligible_matches = m.get_rated_matches(
        m.exclude_mirrors(m.filter_known_heroes(match_log)), *m.HERO_COLUMNS
    )
    aggregations = [F.count("*").alias("sides"), F.sum("win").alias("wins")]
    player_totals = materialize(
        m.explode_sides(eligible_matches)
        .groupBy("player", *MATCHUP_KEY)
        .agg(*aggregations)
    )
    field_totals = player_totals.groupBy(*MATCHUP_KEY).agg(
        F.sum("sides").alias("all_sides"), F.sum("wins").alias("all_wins")
    )
    expected_wins = F.expr(
        "sides * coalesce(try_divide(all_wins - wins, all_sides - sides), 0.5D)"
    )
    return (
        join_skewed_lookup(player_totals, field_totals, list(MATCHUP_KEY))
        .groupBy("player", "opponent_hero")
        .agg(
            F.sum("sides").alias("match_count"),
            F.sum("wins").alias("wins"),
            F.sum(expected_wins).alias("expected_wins"),
        )
    )


def find_name_variants(match_log: DataFrame) -> DataFrame:
    """Find names that share a normalized key, with their ``sides`` count and the most frequent one as ``usual_name``."""
    name_counts = (
        m.explode_sides(match_log)
        .filter(F.col("player") != m.BYE_PLAYER_NAME)
        .groupBy("player")
        .agg(F.count("*").alias("sides"))
    )
    keyed_names = with_name_key(name_counts)
    name_groups = keyed_names.groupBy(NAME_KEY).agg(
        F.min_by("player", F.struct(-F.col("sides"), "player")).alias("usual_name"),
        F.count("*").alias("variants"),
    )
    return join_skewed_lookup(
        keyed_names, name_groups.filter("variants > 1"), NAME_KEY
    ).drop(*NAME_KEY)


def with_name_key(names: DataFrame) -> DataFrame:
    """Keep names with a letter or digit, adding a ``NAME_KEY`` that ignores case, spacing, accents and punctuation."""
    key_exprs = (
        name_match_key(F.col("player")),
        extract_mark_sensitive_letters(F.col("player")),
    )
    return names.filter(F.col("player").rlike(r"[\p{L}\p{N}]")).withColumns(
        dict(zip(NAME_KEY, key_exprs))
    )
