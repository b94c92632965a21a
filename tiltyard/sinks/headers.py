"""Column headers of the exported files. Each layout maps column names to headers, in file order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Layout = dict[str, str]

# Headers of the five result tables, as expected by downstream spreadsheets.
MATCH_RESULTS = {
    "round": "Round",
    "p1_name": "Player 1 Name",
    "p1_hero": "Player 1 Hero",
    "p1_deck": "Player 1 Decklist",
    "p2_name": "Player 2 Name",
    "p2_hero": "Player 2 Hero",
    "p2_deck": "Player 2 Decklist",
    "winner": "Winner",
    "winning_hero": "Winning Hero",
}
PLAYER_STATS = {
    "player": "Player",
    "wins": "Wins",
    "losses": "Losses",
    "win_rate": "Win Rate (%)",
    "heroes_used": "Heroes Used",
}
HERO_STATS = {
    "hero": "Hero",
    "wins": "Wins",
    "losses": "Losses",
    "total_matches": "Total Matches",
    "win_rate": "Win Rate (%)",
}
HERO_MATCHUPS = {
    "hero": "Hero",
    "opponent_hero": "Opponent Hero",
    "wins": "Wins",
    "losses": "Losses",
    "total_matches": "Total Matches",
    "win_rate": "Win Rate (%)",
}
PLAYER_DETAILS = {
    "player": "Player",
    "hero": "Hero",
    "round": "Round",
    "opponent": "Opponent",
    "opponent_hero": "Opponent Hero",
    "result": "Result",
}

# Legacy file format: the win rate header and the per-player file headers.
LEGACY_WIN_RATE_HEADER = "Win Rate"
PLAYER_FILE = {
    "round": "Round",
    "opponent": "Opponent",
    "opponent_hero": "Opponent Hero",
    "result": "Result",
    "player_hero": "Player Hero",
    "player": "Player",
}

# Headers of the browsable decklist catalogue.
DECKLISTS = {
    "player": "Player",
    "hero": "Hero",
    "decklist_url": "Decklist URL",
    "tournament": "Tournament",
}

# Columns that identify the tournament, list or sheet of each row within an export.
SCOPE_HEADERS = {
    "list_id": "List",
    "sheet_id": "Sheet",
    "tournament_url": "Tournament URL",
    "tournament": "Tournament",
}


def to_legacy_layout(layout: Layout) -> Layout:
    """Convert a layout to the legacy format, which has no decklist columns and a different win rate header."""
    base_layout = {
        column: header
        for column, header in layout.items()
        if not column.endswith("_deck")
    }
    return (
        base_layout | {"win_rate": LEGACY_WIN_RATE_HEADER}
        if "win_rate" in base_layout
        else base_layout
    )


def to_leaderboard_layout(layout: Layout) -> Layout:
    """Prepend the ``place`` column, since row order is not preserved across files written by multiple tasks."""
    return {"place": "Place"} | layout


def to_underscored_layout(layout: Layout) -> Layout:
    """Replace spaces in the layout's headers with underscores."""
    return {column: header.replace(" ", "_") for column, header in layout.items()}


def with_headers(df: DataFrame, layout: Layout, *scope_cols: str) -> DataFrame:
    """Select the layout's columns followed by the scope columns, each aliased to its header."""
    headers = layout | {column: SCOPE_HEADERS[column] for column in scope_cols}
    return df.select(
        *[F.col(column).alias(header) for column, header in headers.items()]
    )
