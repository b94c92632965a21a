"""Build, write and read small input tables without Spark."""

from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SITE = "https://cards.example"
START_TIME = datetime(2024, 11, 4, tzinfo=UTC)

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_MATCH_FIELDS = {
    "match_id": pa.int64(),
    "tournament_id": pa.int64(),
    "tournament": _TEXT,
    "round_num": pa.int32(),
    "row_idx": pa.int32(),
    **dict.fromkeys(
        ["p1_name", "p1_hero", "p1_deck", "p2_name", "p2_hero", "p2_deck", "winner"],
        _TEXT,
    ),
    "played_at": _INSTANT,
    "scraped_at": _INSTANT,
}
_FETCH_FIELDS = {
    "fetch_id": pa.int64(),
    "url": _TEXT,
    "fetched_at": _INSTANT,
    "status": pa.int32(),
    "html": _TEXT,
}
_DECK_ENTRY_TYPE = pa.struct({"section": _TEXT, "card": _TEXT, "quantity": _TEXT})
TABLE_SCHEMAS = {
    "match_log": _MATCH_FIELDS,
    "match_rescrapes": {"rescrape_id": pa.int64()} | _MATCH_FIELDS,
    "deck_lists": {"decklist_url": _TEXT, "cards": pa.list_(_DECK_ENTRY_TYPE)},
    "round_pages": _FETCH_FIELDS,
    "deck_pages": _FETCH_FIELDS,
    "event_pages": _FETCH_FIELDS | {"kind": _TEXT},
    "link_lists": {"list_id": pa.int64(), "body": _TEXT},
    "hero_sheets": {"sheet_id": pa.int64(), "body": _TEXT},
    "matchup_sheets": {"sheet_id": pa.int64(), "body": _TEXT},
}


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table])), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Tables without given rows are empty."""
    for table in TABLE_SCHEMAS:
        write_file(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_match(
    match_id, p1="Ann", p2="Bob", winner="Ann", heroes=("Ash", "Birch"), **overrides
) -> dict:
    row = {
        "match_id": match_id,
        "tournament_id": 1,
        "tournament": "Cup",
        "round_num": 1,
        "row_idx": 1,
    }
    row |= {
        "p1_name": p1,
        "p2_name": p2,
        "p1_hero": heroes[0],
        "p2_hero": heroes[1],
        "winner": winner,
    }
    return (
        row
        | {
            "p1_deck": None,
            "p2_deck": None,
            "played_at": START_TIME,
            "scraped_at": START_TIME,
        }
        | overrides
    )


def make_deck(url: str, cards, section="Pitch 1") -> dict:
    return {
        "decklist_url": url,
        "cards": [
            {"section": section, "card": str(card), "quantity": "3"} for card in cards
        ],
    }


def fetch(fetch_id, url, html, status=200, minute=0, **overrides) -> dict:
    fetched_at = START_TIME + timedelta(minutes=minute)
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": fetched_at,
        "status": status,
        "html": html,
    } | overrides


def results_link(slug: str) -> str:
    return f"{SITE}/en/coverage/{slug}/results/"


def seat_html(name, hero, won=False, deck_path=None) -> str:
    """Build the HTML for one player in a result row. Pass None as the name or hero to omit that element."""
    deck_link = f' <a href="{deck_path}">View decklist</a>' if deck_path else ""
    name_html = "" if name is None else f"<span>{escape(name)}</span>"
    hero_html = (
        ""
        if hero is None
        else f'<div class="tournament-coverage__player-hero-and-deck">{escape(hero)}{deck_link}</div>'
    )
    winner_class = " tournament-coverage__player--winner" if won else ""
    return f'<div class="tournament-coverage__player{winner_class}">{name_html}{hero_html}</div>'


def row_html(*seats: str) -> str:
    return f'<div class="tournament-coverage__row--results">{"".join(seats)}</div>'
