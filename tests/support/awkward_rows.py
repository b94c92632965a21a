"""Small edge-case test tables. All names, pages and sheets are synthetic, and many are deliberately malformed."""

from datetime import timedelta
from random import Random

from tests.support.tables import (
    SITE,
    START_TIME,
    make_deck,
    fetch,
    make_match,
    results_link,
    row_html,
    seat_html,
)

NAMES = [
    "Ann",
    "ann",
    'Bo, "the" Bold',
    "Zoë",
    "Zoe\u0308",
    "Ａ",
    "😀",
    "",
    "a/b",
    "a-b",
    "x" * 320,
    "None",
]
HEROES = [
    "Unit 7/B",
    "unit 7/b",
    "Unit 7-B",
    "Vorven, Amber Ferrier",
    "",
    "hero",
    "St. `Tick`",
]
TITLES = {1: "League 2024", 2: "Cup", 3: "Cup", 4: "", 2**40: "Open 2024"}


def all_tables() -> dict[str, list[dict]]:
    log_rows = match_log()
    return {
        "match_log": log_rows,
        "match_rescrapes": rescrapes(log_rows),
        "deck_lists": deck_lists(),
        "round_pages": round_pages(),
        "deck_pages": deck_pages(),
        "event_pages": event_pages(),
        "link_lists": [
            {"list_id": list_id, "body": body}
            for list_id, body in enumerate(link_bodies())
        ],
        "hero_sheets": [
            {"sheet_id": sheet_id, "body": body}
            for sheet_id, body in enumerate(sheet_bodies("Opponent"))
        ],
        "matchup_sheets": [
            {"sheet_id": sheet_id, "body": body}
            for sheet_id, body in enumerate(sheet_bodies("Opponent Hero"))
        ],
    }


def match_log() -> list[dict]:
    """Build matches with few distinct names and timestamps to force ties, skewed so Ann and tournament 1 hold a third of the rows."""
    rng, rows = Random(1), []
    names = NAMES + ["Ann"] * 5
    decks = [None, None, "", *(f"deck/{deck_id}" for deck_id in range(45))]
    hour_offsets = [
        0,
        0,
        1,
        24 * 27 - 1,
        24 * 27,
        24 * 58 - 1,
        24 * 58,
        24 * 148 - 1,
        24 * 148,
        24 * 150,
    ]
    for match_id in range(-3, 240):
        p1 = rng.choice(names)
        p2 = rng.choice(names)
        tournament_id = rng.choice([1, *TITLES])
        played_at = START_TIME + timedelta(hours=rng.choice(hour_offsets))
        row = make_match(
            match_id,
            p1,
            p2,
            rng.choice([p1, p1, p1, p2, p2, None, "Nobody"]),
            rng.choices(HEROES, k=2),
        )
        row |= {
            "tournament_id": tournament_id,
            "tournament": TITLES[tournament_id],
            "row_idx": match_id,
        }
        row |= {
            "round_num": rng.choice([0, 1, 2, 5, 22]),
            "p1_deck": rng.choice(decks),
            "p2_deck": rng.choice(decks),
        }
        rows.append(
            row
            | {
                "played_at": None if match_id % 17 == 0 else played_at,
                "scraped_at": played_at,
            }
        )
    rows.append(
        make_match(
            500,
            "Drawer",
            "Other Drawer",
            None,
            ("Only Draws", "Only Draws"),
            tournament_id=9,
            round_num=-1,
        )
    )
    rows.append(make_match(501, "Lucky", "None", "Lucky", ("Only Byes", "")))
    rows.append(make_match(502, "Isle A", "Isle B", "Isle A", ("Unbeaten", "Winless")))
    rows += rng.choices(rows, k=15) + [rows[7]] * 60
    rng.shuffle(rows)
    return rows


def rescrapes(log_rows: list[dict]) -> list[dict]:
    rng = Random(2)
    delays = [timedelta(hours=hours) for hours in (-1, 0, 1, 1, 167.5, 168, 168.5)] + [
        timedelta(hours=168, microseconds=1)
    ]
    rows = [
        row
        | {
            "winner": rng.choice([row["p1_name"], row["p2_name"], None]),
            "scraped_at": row["scraped_at"] + rng.choice(delays),
        }
        for row in rng.choices(log_rows, k=150)
    ]
    rows += [
        make_match(600),
        make_match(600, winner="Bob"),
        make_match(502, "Isle A", "Isle B", None, ("Unbeaten", "Winless")),
    ]
    return [row | {"rescrape_id": rescrape_id} for rescrape_id, row in enumerate(rows)]


def deck_lists() -> list[dict]:
    rng = Random(3)
    rows = [
        make_deck(
            f"deck/{deck_id}",
            rng.sample(range(deck_id % 3 * 4, deck_id % 3 * 4 + 8), rng.randint(5, 7)),
        )
        for deck_id in range(34)
    ]
    edge_case_cards = [
        {"section": "Pitch 0", "card": "1", "quantity": "03"},
        {"section": "Pitch 2", "card": "1", "quantity": "two"},
        {"section": "Pitch 2", "card": "", "quantity": "1"},
        {"section": "Pitch 3", "card": None, "quantity": "1"},
        {"section": None, "card": "2", "quantity": None},
        {"section": "Hero/Equipment", "card": "Helm", "quantity": "1000"},
        {"section": "pitch 1", "card": "😀", "quantity": "2\n"},
        None,
    ]
    return rows + [
        {"decklist_url": "deck/34", "cards": edge_case_cards},
        {"decklist_url": "deck/35", "cards": None},
        make_deck("deck/36", []),
        make_deck("deck/37", ["Helm"], "Hero/Equipment"),
        make_deck("deck/38", ["lone"]),
        make_deck("deck/39", ["1", "partner"]),
        rows[0] | {"decklist_url": "deck/40"},
        rows[0] | {"decklist_url": "unused"},
    ]


def round_pages() -> list[dict]:
    rng = Random(4)

    def random_page(num_rows=4) -> str:
        def random_seat(won: bool) -> str:
            return seat_html(
                rng.choice(NAMES),
                rng.choice(HEROES),
                won,
                rng.choice([None, *(f"/d/{n}/" for n in range(9))]),
            )

        return "".join(
            row_html(random_seat(rng.random() < 0.5), random_seat(rng.random() < 0.7))
            for _ in range(num_rows)
        )

    ann = seat_html("Ann", "Ash", True, "/d/1/")
    bob = seat_html("Bob", "Birch")
    edge_case_html = (
        f"<!-- {row_html(ann, bob)} --><script>let t = '{row_html(ann, bob)}';</script>"
        + row_html()
        + row_html(ann)
        + row_html(bob, ann, seat_html(None, None))
        + """<DIV data-note='a > b' CLASS = 'wide  tournament-coverage__row--results'>
             <div class=tournament-coverage__player--winner><span>no player</span></div>
             <div class=tournament-coverage__player><span> A <b>&amp;</b>&nbsp;B </span><span>rated</span></i>
               <div class="tournament-coverage__player-hero-and-deck"><a name=x></a><em>Ash</em><br>View decklist too
               <a href=/d/2/>View decklist</a></div></div>"""
        + f"{ann}</DIV>"
        + row_html(ann, bob).removesuffix("ch</div></div></div>")
    )
    rounds_by_slug = {
        "gappy-cup": [1, 2, 4, 8],
        "5th-coupe-d'été": [1, 4, 7, 10, 13, 16, 19, 20, 21],
        "late-start": [3, 4],
        "GAPPY-CUP": [1],
    }
    pages = [
        (f"{results_link(slug)}{round_num}/", random_page(), 200, 0)
        for slug, round_nums in rounds_by_slug.items()
        for round_num in round_nums
    ]
    polled_url = results_link("live") + "1/"
    unchanged_html = random_page()
    pages += [
        (polled_url, html, status, minute)
        for html, status, minute in [
            (unchanged_html, 200, 0),
            (unchanged_html, 200, 5),
            (random_page(6), 200, 500),
            (random_page(2), 200, 70),
            (None, 200, 80),
            (random_page(3), 200, 500),
            (random_page(), 503, 600),
            (None, None, 700),
        ]
    ]
    pages += [
        (results_link("live") + "2/", random_page(), 200, 0),
        (results_link("live") + "2/", "<p>withdrawn</p>", 200, 1),
        (results_link("live") + "3/", random_page(), 404, 0),
        (results_link("live") + "4/", None, None, 0),
        (results_link("broken") + "1/", edge_case_html, 200, 0),
        (
            results_link("broken") + "2/",
            random_page() + row_html(ann, seat_html(None, None)),
            200,
            0,
        ),
        (results_link("broken") + "3/", row_html(seat_html("Bob", None), ann), 200, 0),
        (results_link("all-drawn") + "1/", row_html(bob, bob), 200, 0),
        (results_link("blank") + "1/", None, 200, 0),
        (results_link("down") + "1/", random_page(), 500, 0),
        ("http://elsewhere.example/mirror/results/1/", random_page(), 200, 0),
        *[
            (results_link("live") + suffix, random_page(), 200, 0)
            for suffix in ("", "0/", "05/", "5", "5/?print=1", "5/\n", "final/")
        ],
    ]
    return [fetch(fetch_id, *values) for fetch_id, values in enumerate(pages)]


def link_bodies() -> list[str | None]:
    gappy_url = results_link("gappy-cup")
    live_url = results_link("live")
    other_slugs = [
        "5th-coupe-d'été",
        "late-start",
        "broken",
        "all-drawn",
        "blank",
        "down",
        "never-fetched",
    ]
    return [
        None,
        "",
        f"{gappy_url}\r\n\r\n \u2003{live_url}\u00a0\r\n{gappy_url}\r\n{results_link('GAPPY-CUP')}",
        "\n".join(map(results_link, other_slugs)),
        f"{live_url[:-1]}\n# to do\n{live_url}1/\n{live_url.upper()}\nhttp://elsewhere.example/mirror/results/\n",
        f"{live_url}\n{live_url}",
        f"{results_link('all-drawn')}\n{results_link('broken')}",
    ]


def deck_pages() -> list[dict]:
    def table_html(heading: str, *cells: str) -> str:
        return (
            f"<table><tr><th>{heading}</th></tr>"
            + "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
            + "</table>"
        )

    axe = '3 x <a href="n/axe.png">Axe &amp; Ox <span><img src="l/axe.png"></span></a>'
    cowl = "<b>2</b>&nbsp;&times; <a href='n/cowl.png'>Cowl</a>"
    pages = [
        (
            0,
            table_html("Pitch 2", axe, "no link", axe)
            + table_html("Hero / Weapon / Equipment", cowl)
            + table_html("Pitch 2", cowl),
            200,
        ),
        (1, table_html("Pitch 1", cowl), 200),
        (
            1,
            table_html("Format", axe)
            + table_html("<b>Pitch 0</b>", axe, cowl)
            + table_html("PITCH 1", axe)
            + table_html(" Pitch 3", axe),
            200,
        ),
        (1, "<p>busy</p>", 429),
        (2, table_html("Pitch 1", axe, "1 x <a>No address</a>"), 200),
        (
            3,
            table_html("Pitch 1", '1 x <a href="n.png">No image<span></span></a>'),
            200,
        ),
        (
            4,
            table_html(
                "Pitch 1", '1 x <a href="n.png">No source<span><img alt=""></span></a>'
            ),
            200,
        ),
        (5, None, 200),
        (
            6,
            table_html("Pitch 3", '<a href="">x marks it</a>', axe).removesuffix(
                "</span></a></td></tr></table>"
            ),
            200,
        ),
        (7, None, None),
    ]
    return [
        fetch(fetch_id, f"{SITE}/d/{deck_id}/", html, status)
        for fetch_id, (deck_id, html, status) in enumerate(pages)
    ]


def event_pages() -> list[dict]:
    def card_html(href: str | None, content: str = "") -> str:
        href_attr = "" if href is None else f' href="{href}"'
        return f'<div class="col listblock-item"><a class="item-link"{href_attr}>{content}</a></div>'

    def section_html(heading: str, *cards: str) -> str:
        return (
            f'<div class="block-pageLinkBlockWithURL">{heading}{"".join(cards)}</div>'
        )

    def tournament_html(
        href: str | None,
        game_format="Classic Constructed",
        name='<h5 class="p-0"> Main <i>event</i></h5>',
    ) -> str:
        return card_html(href, f'{name}<p>Hall 1</p><p class="m-0">{game_format}</p>')

    pairings_heading = "<h5>Pairings, Results, and Standings</h5>"
    dates = [
        "Jun 30, 2025",
        "Jul 1, 2025",
        "May 30-Jun 1, 2025",
        "March 7, 2025",
        "Feb 30, 2024",
        " mar 7 - 9 ,x, 2023 ",
    ]
    events = [
        card_html(
            f"/e/{event_id}/", f"<h5> Event &amp; {event_id}</h5><p>{date_text}</p>"
        )
        for event_id, date_text in enumerate(dates)
    ]
    calendar = (
        section_html(
            "<h2> <b>JUNE</b> 2025 </h2>",
            *events,
            card_html(None, "<h5>No link</h5>"),
            card_html("e/0/"),
            events[0],
        )
        + section_html("<h2>News</h2>", events[0])
        + section_html("", events[1])
        + section_html("<h2>Mayhem</h2>")
    )
    tournaments = (
        tournament_html("/coverage/gappy-cup/") * 2
        + tournament_html("/coverage/draft/", "Booster Draft")
        + tournament_html(None)
        + tournament_html(
            "//cards.example/coverage/live", "<b>Classic</b> Constructed, 9 rounds", ""
        )
        + tournament_html("../../coverage/5th-coupe-d'été/")
        + tournament_html("/en/coverage/broken/")
        + tournament_html("/coverage/spaced/", "Classic&nbsp;Constructed")
    )
    pages = [
        ("/en/organised-play/", "calendar", calendar, 200),
        ("/quiet/", "calendar", None, 200),
        ("/e/0/", "calendar", calendar, 200),
        (
            "/e/0/",
            "event",
            card_html("/travel/", "<h5>Travel</h5>")
            + card_html("../../r/0/", pairings_heading)
            + card_html("/r/9/", pairings_heading),
            200,
        ),
        (
            "/e/1/",
            "event",
            card_html(
                f"{SITE}/r/0/",
                "<h5><em>Live Pairings, Results, and Standings!</em></h5>",
            ),
            200,
        ),
        ("/e/2/", "event", card_html("missing/?a=1&amp;b=2", pairings_heading), 200),
        (
            "/e/3/",
            "event",
            pairings_heading + card_html("/r/0/", pairings_heading),
            200,
        ),
        (
            "/e/4/",
            "event",
            card_html("/r/0/", "<h5>Pairings, <b>Results</b>, and Standings</h5>")
            + card_html(None, pairings_heading),
            200,
        ),
        ("/e/5/", "event", card_html("/r/1/", pairings_heading), 200),
        ("/r/0/", "resources", tournaments, 200),
        ("/r/1/", "resources", tournaments, 500),
    ]
    return [
        fetch(fetch_id, SITE + path, html, status, kind=kind)
        for fetch_id, (path, kind, html, status) in enumerate(pages)
    ]


def sheet_bodies(opponent_header: str) -> list[str | None]:
    rng = Random(5)
    header = f"Hero,{opponent_header},Wins,Losses,Total Matches,Win Rate (%)"
    heroes = [
        "Ash",
        "ash",
        '"Birch, the ""Tall"""',
        "",
        " padded ",
        '"two\r\nlines"',
        "hero",
        "😀",
        "Ａ",
    ]
    counts = [
        "0",
        "3",
        "10",
        " 12 ",
        "007",
        "",
        "n/a",
        "-1",
        "1.0",
        "9" * 19,
        "٣",
        "5\t",
    ]
    rates = [
        "60",
        "40.0",
        "62.5%",
        " 5%0.5 ",
        "61.5",
        "",
        "?",
        "1e2",
        "NaN",
        "100",
        "0.0",
    ]

    def random_records(count: int) -> list[str]:
        return [
            ",".join(
                [
                    *rng.choices(heroes, k=2),
                    *rng.choices(counts[:5] * 3 + counts, k=3),
                    rng.choice(rates),
                ]
            )
            for _ in range(count)
        ]

    return [
        None,
        "",
        "\ufeff",
        header,
        "Hero,Wins,Losses\nAsh,1,2",
        header.lower() + "\nAsh,Ash,1,1,2,50",
        "\n".join([header, *random_records(90)]) + "\n",
        "\ufeff\r\n"
        + "\r\n\r\n".join(
            [
                header.replace(" (%)", ""),
                *random_records(12),
                "Ash",
                " ",
                '""',
                ",,,,,,,,",
            ]
        ),
        f'\ufeff"Win Rate",Win Rate (%),Notes,Total Matches,Losses,Wins,{opponent_header},"Hero",Hero\n'
        '1,70,"a,\n\nb",10,3,7,B,A,Z',
        f"{header}\nAsh,Birch,4,4,10,50\nBirch,Ash,4,4,10,50",
        "Hero,Wins,Losses,Total Matches,Win Rate (%)\nAsh,1,3,4,25.0\n,0,7,7,0.0\nBirch,,,,",
    ]
