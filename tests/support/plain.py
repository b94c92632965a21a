"""Brute-force versions of the building blocks of the crawl and sheet jobs, on lists of dictionaries."""

import csv
import io
import re
from collections import defaultdict
from datetime import date, datetime
from functools import cache
from urllib.parse import urljoin

from tests.support import dom
from tests.support.tables import SITE, read_rows

CSS_PREFIX = "tournament-coverage__"
MATCH_FIELDS = "p1_name p1_hero p1_deck p2_name p2_hero p2_deck winner"


def group_by(rows, key: str) -> list[tuple[dict, list[dict]]]:
    """The distinct values of the named columns, each with its rows."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key.split())].append(row)
    return [
        (dict(zip(key.split(), values)), members) for values, members in groups.items()
    ]


def explode_sides(matches) -> list[dict]:
    found = []
    for match in matches:
        won_by = next(
            (seat for seat in (1, 2) if match["winner"] == match[f"p{seat}_name"]), None
        )
        for seat, other in ((1, 2), (2, 1)):
            own = {
                "player": match[f"p{seat}_name"],
                "hero": match[f"p{seat}_hero"],
                "decklist_url": match[f"p{seat}_deck"],
            }
            faced = {
                "opponent": match[f"p{other}_name"],
                "opponent_hero": match[f"p{other}_hero"],
            }
            result = "Win" if match["winner"] == own["player"] else "Loss"
            found.append(
                match
                | own
                | faced
                | {
                    "side": seat,
                    "win": won_by == seat,
                    "loss": won_by == other,
                    "result": result,
                }
            )
    return found


def win_loss_record(played: list[dict]) -> dict:
    wins = sum(side["win"] for side in played)
    losses = sum(side["loss"] for side in played)
    rate = round(wins / (wins + losses) * 100, 2) if wins else 0.0
    return {
        "wins": wins,
        "losses": losses,
        "total_matches": wins + losses,
        "win_rate": rate,
    }


def decided_records(matches, key: str) -> list[dict]:
    decided = [side for side in explode_sides(matches) if side["win"] or side["loss"]]
    return [
        values | win_loss_record(played) for values, played in group_by(decided, key)
    ]


def player_records(matches, key: str) -> list[dict]:
    return [
        values
        | win_loss_record(played)
        | {"heroes_used": ", ".join(sorted({side["hero"] for side in played}))}
        for values, played in group_by(explode_sides(matches), key)
    ]


def sort_by_win_rate(records: list[dict], name: str) -> list[dict]:
    return sorted(
        records, key=lambda row: (-row["win_rate"], -row["total_matches"], row[name])
    )


def successful_fetches(data_dir: str, table: str) -> list[dict]:
    fetches = [fetch for fetch in read_rows(data_dir, table) if fetch["status"] == 200]
    return sorted(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


@cache
def current_pages(data_dir: str, table: str) -> dict[str, dict]:
    return {fetch["url"]: fetch for fetch in successful_fetches(data_dir, table)}


def parse_round_url(url: str) -> dict | None:
    found = re.fullmatch(r"(.*/results/)([1-9]|1[0-9]|20)/", url)
    return found and {"tournament_url": found[1], "round_num": int(found[2])}


def title(tournament_url: str) -> str:
    slug = tournament_url.removesuffix("/results/").rpartition("/")[2]
    return " ".join(slug.split("-")).title()


def parse_result_rows(fetch: dict, link_text: str = "View decklist") -> list[dict]:
    """The result rows of a fetched round, each a match or a reason."""
    rows = []
    for number, element in enumerate(
        dom.parse(fetch["html"]).all("div", f"{CSS_PREFIX}row--results"), 1
    ):
        row = parse_round_url(fetch["url"]) | {
            "fetch_id": fetch["fetch_id"],
            "row_idx": number,
        }
        seats = element.all("div", f"{CSS_PREFIX}player")[:2]
        names, heroes = (
            [seat.first("span") for seat in seats],
            [seat.first("div", f"{CSS_PREFIX}player-hero-and-deck") for seat in seats],
        )
        faults = {
            "too_few_players": len(seats) < 2,
            "no_name": None in names,
            "no_hero": None in heroes,
        }
        row["reason"] = next(
            (reason for reason, applies in faults.items() if applies), None
        )
        if row["reason"] is None:
            for prefix, name, hero in zip(("p1", "p2"), names, heroes):
                decks = [
                    SITE + link.attributes["href"]
                    for link in hero.all("a")
                    if "href" in link.attributes
                ]
                row |= {
                    f"{prefix}_name": name.compact_text,
                    f"{prefix}_deck": next(iter(decks), None),
                }
                row[f"{prefix}_hero"] = hero.compact_text.replace(link_text, "").strip()
            marked = [
                name.compact_text
                for seat, name in zip(seats, names)
                if seat.is_a("div", f"{CSS_PREFIX}player--winner")
            ]
            row["winner"] = next(iter(marked), None)
            row["winning_hero"] = next(
                (side["hero"] for side in explode_sides([row]) if side["win"]), None
            )
        rows.append(
            row
            | {
                "tournament": title(row["tournament_url"]),
                "round": f"Round {row['round_num']}",
            }
        )
    return rows


@cache
def current_rows(
    data_dir: str, link_text: str = "View decklist"
) -> dict[str, list[dict]]:
    pages = current_pages(data_dir, "round_pages")
    return {
        url: parse_result_rows(fetch, link_text)
        for url, fetch in pages.items()
        if parse_round_url(url)
    }


def filter_valid_matches(rows) -> list[dict]:
    return [row for row in rows if row["reason"] is None]


def all_result_rows(data_dir: str) -> list[dict]:
    return [row for rows in current_rows(data_dir).values() for row in rows]


def is_malformed(row: dict) -> bool:
    return row["reason"] in ("no_name", "no_hero")


def visited_round_urls(data_dir: str, tournament_url: str, patience: int) -> list[str]:
    """The addresses of the rounds that are looked at until so many in a row have been empty."""
    urls = [f"{tournament_url}{number}/" for number in range(1, 21)]
    filled = "".join(
        "x" if filter_valid_matches(current_rows(data_dir).get(url, [])) else "-"
        for url in urls
    )
    before, gap, _ = filled.partition("-" * patience)
    return urls[: len(before + gap)]


def matches_until_stop(
    data_dir: str, tournament_urls, patience: int, link_text: str = "View decklist"
) -> list[dict]:
    urls = [
        url
        for tournament in set(tournament_urls)
        for url in visited_round_urls(data_dir, tournament, patience)
    ]
    return [
        match
        for url in urls
        for match in filter_valid_matches(
            current_rows(data_dir, link_text).get(url, [])
        )
    ]


def lines(data_dir: str) -> list[dict]:
    return [
        {"list_id": row["list_id"], "line_no": number, "url": line.strip()}
        for row in read_rows(data_dir, "link_lists")
        for number, line in enumerate((row["body"] or "").split("\n"), 1)
        if line.strip()
    ]


def validate_links(data_dir: str) -> list[dict]:
    checked = []
    for line in lines(data_dir):
        url = re.sub(r"/results\Z", "/results/", line["url"])
        passed = {
            "bad_prefix": url.startswith(f"{SITE}/en/coverage/"),
            "bad_suffix": url.endswith("/results/"),
            "unreachable": f"{url}1/" in current_pages(data_dir, "round_pages"),
        }
        verdict = next((fault for fault, fine in passed.items() if not fine), "ok")
        checked.append(
            line
            | {
                "url": url,
                "verdict": verdict,
                "tournament": title(url) if verdict == "ok" else None,
            }
        )
    return checked


def valid_urls(data_dir: str) -> set[str]:
    return {line["url"] for line in validate_links(data_dir) if line["verdict"] == "ok"}


def well_formed_matches(data_dir: str, tournament_url: str) -> list[dict]:
    """A tournament's matches in page order, without the rounds that hold a malformed row."""
    pages = [
        current_rows(data_dir).get(f"{tournament_url}{number}/", [])
        for number in range(1, 21)
    ]
    found = [
        match
        for rows in pages
        if not any(map(is_malformed, rows))
        for match in filter_valid_matches(rows)
    ]
    return [match for match in found if match["tournament_url"] == tournament_url]


def listed_matches(data_dir: str) -> list[dict]:
    return [
        match | line
        for line in lines(data_dir)
        for match in well_formed_matches(data_dir, line["url"])
    ]


@cache
def deck_cards(data_dir: str) -> dict[str, list[dict] | None]:
    """The cards of every current deck page, or None for a rejected one."""
    headings = {"Hero/Equipment": "Hero / Weapon / Equipment"} | {
        f"Pitch {n}": f"Pitch {n}" for n in range(4)
    }
    decks = {}
    for url, fetch in current_pages(data_dir, "deck_pages").items():
        cells, cards = dom.parse(fetch["html"]).all("th"), []
        for section, heading in headings.items():
            table = next(
                (cell.above("table") for cell in cells if cell.sole_text == heading),
                dom.Element(),
            )
            if table is None:
                cards.append({"section": None})
                continue
            for pos, row in enumerate(
                [row for row in table.all("tr")[1:] if row.first("a")], 1
            ):
                link = row.first("a")
                images = [link.attributes.get("href")] * 2
                if preview := link.first("span"):
                    images[1] = (preview.first("img") or dom.Element()).attributes.get(
                        "src"
                    )
                card = {
                    "card": link.compact_text,
                    "quantity": row.compact_text.partition("x")[0].strip(),
                }
                cards.append(
                    {"decklist_url": url, "section": section, "pos": pos}
                    | card
                    | dict(zip(("normal_img", "large_img"), images))
                )
        decks[url] = None if any(None in card.values() for card in cards) else cards
    return decks


def pages_of_kind(data_dir: str, kind: str) -> dict[str, dom.Element]:
    return {
        url: dom.parse(fetch["html"])
        for url, fetch in current_pages(data_dir, "event_pages").items()
        if fetch["kind"] == kind
    }


def card_href(card: dom.Element | None) -> str | None:
    link = card and card.first("a", "item-link")
    return link and link.attributes.get("href")


def month_sections(data_dir: str) -> list[dict]:
    months = [date(2000, number, 1).strftime("%B").lower() for number in range(1, 13)]
    return [
        {
            "calendar_url": url,
            "month": heading.text,
            "cards": section.all("div", "listblock-item"),
        }
        for url, page in pages_of_kind(data_dir, "calendar").items()
        for section in page.all("div", "block-pageLinkBlockWithURL")
        if (heading := section.first("h2"))
        and re.search("|".join(months), heading.text.lower())
    ]


def event_date(dates: str) -> date | None:
    found = re.fullmatch(
        r"\s*([A-Za-z]{3})\s(?:[^,]*[-\s])?([0-9]+)\s*,(?:.*,)?\s*([0-9]+)\s*",
        dates,
        re.DOTALL,
    )
    try:
        return found and date(
            int(found[3]), datetime.strptime(found[1], "%b").month, int(found[2])
        )
    except (ValueError, OverflowError):
        return None


def calendar_events(data_dir: str) -> list[dict]:
    events = []
    for calendar, sections in group_by(month_sections(data_dir), "calendar_url"):
        cards = [
            (section["month"], card)
            for section in sections
            for card in section["cards"]
            if card_href(card) is not None
        ]
        for number, (month, card) in enumerate(cards, 1):
            name, dates = (
                card.first("a", "item-link").first(tag) for tag in ("h5", "p")
            )
            event = calendar | {
                "event_no": number,
                "month": month,
                "event_url": urljoin(f"{SITE}/", card_href(card)),
            }
            event |= {
                "name": name.text if name else "Unknown Event",
                "dates": dates.text if dates else "No dates",
            }
            day = event_date(event["dates"])
            events.append(
                event
                | {
                    "event_date": day,
                    "status": "past" if day and day < date(2025, 7, 1) else "upcoming",
                }
            )
    return events


def resources_links(data_dir: str) -> dict[str, str]:
    links = {}
    for url, page in pages_of_kind(data_dir, "event").items():
        headings = [
            h5
            for h5 in page.all("h5")
            if "Pairings, Results, and Standings" in h5.sole_text
        ]
        if (
            headings
            and (href := card_href(headings[0].above("div", "listblock-item")))
            is not None
        ):
            links[url] = urljoin(url, href)
    return links


def tournament_cards(data_dir: str) -> list[dict]:
    cards = []
    for page_url, page in pages_of_kind(data_dir, "resources").items():
        for number, card in enumerate(page.all("div", "listblock-item"), 1):
            name = card.first("h5", "p-0")
            game_format = card.first("p", "m-0")
            if (
                card_href(card) is not None
                and game_format
                and "Classic Constructed" in game_format.text
            ):
                url = urljoin(page_url, card_href(card))
                results = (
                    url.replace(SITE, f"{SITE}/en", 1).removesuffix("/") + "/results/"
                )
                found = {
                    "name": name and name.text,
                    "format": game_format.text,
                    "url": url,
                    "results_url": results,
                }
                cards.append({"resources_url": page_url, "card_no": number} | found)
    return cards


@cache
def followed_events(data_dir: str) -> list[dict]:
    """The calendar events that have a resources link, each with the ``cards`` behind it."""
    links = resources_links(data_dir)
    cards = {
        key["resources_url"]: members
        for key, members in group_by(tournament_cards(data_dir), "resources_url")
    }
    linked = [
        event | {"resources_url": links[event["event_url"]]}
        for event in calendar_events(data_dir)
        if event["event_url"] in links
    ]
    return [
        event | {"cards": cards.get(event["resources_url"], [])} for event in linked
    ]


def tournament_links(data_dir: str) -> list[dict]:
    return [
        event | card for event in followed_events(data_dir) for card in event["cards"]
    ]


@cache
def sheet_records(data_dir: str, table: str) -> dict[int, list[dict] | None]:
    """The records of every sheet, or None for a refused one."""
    names = {"hero": "Hero"} | (
        {"opponent_hero": "Opponent Hero"} if table == "matchup_sheets" else {}
    )
    counts = {"wins": "Wins", "losses": "Losses", "total_matches": "Total Matches"}
    sheets = {}
    for sheet in read_rows(data_dir, table):
        text = (sheet["body"] or "").removeprefix("\ufeff")
        header, *records = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ] or [[]]
        rate_header = "Win Rate (%)" if "Win Rate (%)" in header else "Win Rate"
        rows = []
        for number, fields in enumerate(records, 1):
            values = defaultdict(str, reversed(list(zip(header, fields))))
            rate = values[rate_header].replace("%", "").strip(" ")
            row = {
                "sheet_id": sheet["sheet_id"],
                "record_no": number,
                "opponent": values["Opponent"] or None,
            }
            row |= {column: values[name] or None for column, name in names.items()}
            row |= {
                column: (
                    int(values[name])
                    if re.fullmatch(" *[0-9]{1,18} *", values[name])
                    else None
                )
                for column, name in counts.items()
            }
            rows.append(
                row
                | {
                    "win_rate": (
                        float(rate)
                        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", rate)
                        else None
                    )
                }
            )
        sheets[sheet["sheet_id"]] = (
            rows
            if {*names.values(), *counts.values(), rate_header} <= set(header)
            else None
        )
    return sheets
