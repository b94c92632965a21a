"""What the archive queries compute, stated plainly in DuckDB SQL. The tests compare each query with its SQL."""


def build_sides_subquery(matches: str) -> str:
    """A subquery with both sides of every row of a table or subquery of matches."""
    return f"""(
        WITH scored AS (
            SELECT *, CASE WHEN winner = p1_name THEN 1 WHEN winner = p2_name THEN 2 ELSE 0 END AS outcome
            FROM {matches})
        SELECT *, 1 AS side, p1_name AS player, p1_hero AS hero, p1_deck AS decklist_url, p2_name AS opponent,
               p2_hero AS opponent_hero, (outcome = 1)::INT AS win, (outcome = 2)::INT AS loss
        FROM scored
        UNION ALL
        SELECT *, 2, p2_name, p2_hero, p2_deck, p1_name, p1_hero, (outcome = 2)::INT, (outcome = 1)::INT
        FROM scored)"""


ONCE = "(SELECT DISTINCT * FROM match_log)"
SIDES = build_sides_subquery("match_log")
SIDES_ONCE = build_sides_subquery(ONCE)
COUNTS = "sum(win)::BIGINT AS wins, sum(loss)::BIGINT AS losses"
_MONTH = "date_trunc('month', make_timestamp(epoch_us(played_at)))::DATE AS month"
_RATE = "coalesce(printf('%.2f', sum(win)::DOUBLE / nullif(sum(win + loss), 0) * 100)::DOUBLE, 0) AS win_rate"


def _build_records_query(key: str, sides: str = SIDES) -> str:
    return f"SELECT {key}, {COUNTS}, count(*) AS total_matches, {_RATE} FROM {sides} WHERE outcome > 0 GROUP BY {key}"


def _build_players_subquery(key: str) -> str:
    return f"""(
        SELECT *, array_to_string(heroes, ', ') AS heroes_used
        FROM (SELECT {key}, {COUNTS}, {_RATE}, list_sort(list(DISTINCT hero)) AS heroes FROM {SIDES} GROUP BY {key}))"""


MATCH_RESULTS = """
    SELECT match_id, tournament, 'Round ' || round_num AS round,
           p1_name, p1_hero, p1_deck, p2_name, p2_hero, p2_deck, winner,
           CASE WHEN winner = p1_name THEN p1_hero WHEN winner = p2_name THEN p2_hero END AS winning_hero
    FROM match_log"""

PLAYER_DETAILS = f"""
    SELECT match_id, side, tournament, 'Round ' || round_num AS round, player, hero, opponent, opponent_hero,
           CASE WHEN winner = player THEN 'Win' ELSE 'Loss' END AS result
    FROM {SIDES}"""

HERO_STATS = f"SELECT *, rank() OVER (ORDER BY win_rate DESC) AS rank FROM ({_build_records_query('hero')})"
HERO_MATCHUPS = _build_records_query("hero, opponent_hero")
HERO_STATS_BY_TOURNAMENT = _build_records_query("tournament_id, tournament, hero")
MATCHUPS_BY_TOURNAMENT = _build_records_query("tournament_id, hero, opponent_hero")
PLAYER_STATS = f"SELECT *, rank() OVER (ORDER BY win_rate DESC) AS rank FROM {_build_players_subquery('player')}"
PLAYER_STATS_BY_TOURNAMENT = (
    f"SELECT * EXCLUDE (heroes) FROM {_build_players_subquery('tournament_id, player')}"
)

TOP_PLAYERS = f"""
    SELECT (row_number() OVER (ORDER BY win_rate DESC, wins + losses DESC, player))::INT AS place, * EXCLUDE (heroes)
    FROM {_build_players_subquery("player")}
    QUALIFY place <= 20"""

TOP_PLAYERS_BY_TOURNAMENT = f"""
    SELECT tournament_id, (row_number() OVER best_first)::INT AS place, player, wins, losses, win_rate
    FROM {_build_players_subquery("tournament_id, player")}
    WINDOW best_first AS (PARTITION BY tournament_id ORDER BY win_rate DESC, wins + losses DESC, player)
    QUALIFY place <= 20"""

SUMMARY_METRICS = f"""
    SELECT count(DISTINCT tournament_id) AS tournaments, count(*) FILTER (side = 1) AS match_count,
           count(DISTINCT player) AS unique_players, count(DISTINCT hero) FILTER (outcome > 0) AS unique_heroes
    FROM {SIDES}"""

MATCHUP_MATRIX = f"""
    WITH shown AS (SELECT * FROM ({HERO_MATCHUPS}) WHERE total_matches >= 5),
    grid AS (SELECT hero, unnest((SELECT list(DISTINCT hero) FROM shown)) AS opponent_hero
             FROM (SELECT DISTINCT hero FROM shown))
    SELECT hero, opponent_hero, win_rate, round_even(round(win_rate * 100) / 10, 0) / 10 AS label
    FROM grid LEFT JOIN shown USING (hero, opponent_hero)"""

POLARIZED_MATCHUPS = f"""
    SELECT hero, opponent_hero, total_matches, win_rate, abs(win_rate - 50) AS deviation,
           rank() OVER (ORDER BY abs(win_rate - 50) DESC) AS rank
    FROM ({HERO_MATCHUPS}) WHERE win_rate >= 60 OR win_rate <= 40"""

HERO_TOURNAMENT_MATRIX = f"""
    WITH figures AS ({HERO_STATS_BY_TOURNAMENT}),
    grid AS (SELECT unnest((SELECT list(DISTINCT hero) FROM figures)) AS hero, tournament
             FROM (SELECT DISTINCT tournament FROM figures))
    SELECT hero, tournament, coalesce(avg(win_rate), 0) AS win_rate,
           coalesce(avg(total_matches), 0) AS total_matches, coalesce(avg(wins), 0) AS wins
    FROM grid LEFT JOIN figures USING (hero, tournament)
    GROUP BY hero, tournament"""

COMPARISON_TOP_HEROES = f"""
    WITH figures AS (
        SELECT hero, unnest(['wins', 'total_matches', 'win_rate']) AS metric,
               unnest([wins, total_matches, win_rate]) AS figure
        FROM ({_build_records_query("tournament_id, hero")}))
    SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY round(avg(figure), 6) DESC, hero))::INT AS place,
           hero, count(*) AS tournaments, avg(figure) AS mean_value
    FROM figures GROUP BY metric, hero
    QUALIFY place <= 10"""

HERO_WIN_RATE_INTERVALS = f"""
    WITH kept AS (
        SELECT hero, sum(win)::BIGINT AS wins, count(*) AS n, avg(win) AS p, 1.96::DOUBLE AS z
        FROM {SIDES_ONCE}
        WHERE outcome > 0 AND p1_hero <> p2_hero AND '' NOT IN (p1_hero, p2_hero) AND 'None' NOT IN (p1_name, p2_name)
        GROUP BY hero),
    scored AS (
        SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
               z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
        FROM kept)
    SELECT hero, wins, n AS total_matches, 100 * wins / n AS win_rate,
           CASE WHEN wins = 0 THEN 0 ELSE 100 * (centre - margin) END AS lower_rate,
           CASE WHEN wins = n THEN 100 ELSE 100 * (centre + margin) END AS upper_rate
    FROM scored"""

HERO_MONTHLY_TREND = f"""
    WITH months AS (
        SELECT {_MONTH}, hero, count(*) AS appearances, {COUNTS}
        FROM {SIDES} WHERE played_at IS NOT NULL AND hero <> '' GROUP BY 1, 2),
    shares AS (SELECT *, appearances / sum(appearances) OVER (PARTITION BY month) AS share FROM months)
    SELECT this.*, coalesce(earlier.share, 0) AS previous_share
    FROM shares this
    LEFT JOIN shares earlier ON earlier.hero = this.hero AND earlier.month + INTERVAL 1 MONTH = this.month"""

HERO_FIELD_EXPECTATION = f"""
    WITH known AS (SELECT * FROM {SIDES} WHERE hero <> '' AND opponent_hero <> ''),
    field AS (SELECT hero AS opponent_hero, count(*) / sum(count(*)) OVER () AS share
              FROM known WHERE played_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY hero),
    chances AS (SELECT hero, opponent_hero, avg(win) AS chance FROM known WHERE outcome > 0 GROUP BY 1, 2),
    grid AS (SELECT hero, unnest((SELECT list(opponent_hero) FROM field)) AS opponent_hero
             FROM (SELECT DISTINCT hero FROM chances))
    SELECT hero, coalesce(sum(share) FILTER (hero = opponent_hero), 0) AS field_share,
           100 * sum(share * coalesce(chance, 0.5)) AS expected_win_rate
    FROM grid JOIN field USING (opponent_hero) LEFT JOIN chances USING (hero, opponent_hero)
    GROUP BY hero"""

MATCH_LOG_AUDIT = f"""
    WITH counted AS (SELECT *, count(*) AS deliveries FROM match_log GROUP BY ALL),
    crowded_seats AS (SELECT tournament_id FROM {SIDES} WHERE player <> 'None'
                      GROUP BY tournament_id, round_num, player HAVING count(DISTINCT match_id) > 1)
    SELECT tournament_id, count(*) AS match_count, sum(deliveries - 1)::BIGINT AS repeated_rows,
           count(*) FILTER ('None' IN (p1_name, p2_name)) AS byes,
           count(*) FILTER (winner IS NULL) AS no_winner,
           count(*) FILTER (winner NOT IN (p1_name, p2_name)) AS unknown_winner,
           count(*) FILTER (p1_name = p2_name) AS self_matches,
           count(*) FILTER (played_at IS NULL) AS undated,
           (SELECT count(*) FROM crowded_seats seat WHERE seat.tournament_id = counted.tournament_id) AS double_booked,
           greatest(max(round_num), 0) - count(DISTINCT round_num) FILTER (round_num >= 1) AS missing_rounds
    FROM counted GROUP BY tournament_id"""

TOURNAMENT_STANDINGS = f"""
    WITH entrants AS (SELECT * FROM {SIDES_ONCE} WHERE player <> 'None'),
    opponents AS (SELECT tournament_id, player AS opponent, sum(win) AS won FROM entrants GROUP BY 1, 2),
    records AS (
        SELECT tournament_id, player, {COUNTS},
               coalesce(sum(won) FILTER (opponent <> player), 0)::BIGINT AS opponent_wins
        FROM entrants LEFT JOIN opponents USING (tournament_id, opponent) GROUP BY 1, 2)
    SELECT *, rank() OVER (PARTITION BY tournament_id ORDER BY wins DESC, opponent_wins DESC) AS rank FROM records"""

HERO_TOP_CUT_CONVERSION = f"""
    WITH entered AS (SELECT tournament_id, player, first(hero ORDER BY match_id, side) AS hero
                     FROM {SIDES} GROUP BY 1, 2)
    SELECT hero, count(*) AS entries, count(*) FILTER (rank <= 8) AS top_cuts, count(*) FILTER (rank = 1) AS firsts,
           top_cuts / entries AS conversion
    FROM ({TOURNAMENT_STANDINGS}) JOIN entered USING (tournament_id, player) GROUP BY hero"""

PLAYER_HEAD_TO_HEAD = f"""
    SELECT player AS player_a, opponent AS player_b, count(*) AS meetings, sum(win)::BIGINT AS a_wins,
           sum(loss)::BIGINT AS b_wins, count(*) FILTER (outcome = 0) AS undecided, max(played_at) AS last_played_at
    FROM {SIDES_ONCE} WHERE player < opponent AND 'None' NOT IN (player, opponent) GROUP BY 1, 2"""

OPPONENT_SCOUTING = f"""
    WITH dated AS (SELECT * FROM {SIDES_ONCE} WHERE played_at IS NOT NULL AND player <> 'None'),
    entries AS (SELECT tournament_id, player, min(played_at) AS entered_at,
                       first(hero ORDER BY played_at, match_id, side) AS hero
                FROM dated GROUP BY 1, 2)
    SELECT entries.*, last(dated.hero ORDER BY played_at, match_id, side) AS previous_hero,
           coalesce(sum(win), 0)::BIGINT AS prior_wins, coalesce(sum(loss), 0)::BIGINT AS prior_losses
    FROM entries LEFT JOIN dated ON dated.player = entries.player AND played_at < entered_at
    GROUP BY ALL"""

HERO_SWITCHES = f"""
    SELECT previous_hero, hero, count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY previous_hero) AS share
    FROM ({OPPONENT_SCOUTING}) WHERE previous_hero <> '' AND hero <> '' GROUP BY previous_hero, hero"""

_CATALOGUE = f"""(
    SELECT player, hero, decklist_url, last(tournament ORDER BY match_id, side) AS tournament,
           min([match_id, side]) AS first_seen
    FROM {SIDES} GROUP BY 1, 2, 3)"""

DECKLIST_CATALOGUE = f"SELECT * EXCLUDE (first_seen) FROM {_CATALOGUE}"

# The two queries that take choices keep all rows as written. Replace this mark by a condition to choose.
ALL_CHOSEN = "/* chosen */ TRUE"

DECKLIST_FILTER = f"SELECT player, hero, tournament FROM {_CATALOGUE} WHERE decklist_url <> '' AND {ALL_CHOSEN}"

DECK_SCOUTING_JOB = f"""
    WITH picks AS (
        SELECT * FROM {_CATALOGUE} LEFT JOIN deck_lists USING (decklist_url)
        WHERE decklist_url <> '' AND {ALL_CHOSEN}
        QUALIFY row_number() OVER (PARTITION BY player ORDER BY first_seen) = 1),
    lines AS (
        SELECT player, hero, decklist_url, tournament, pos::INT AS pos,
               cards[pos].section AS section, cards[pos].card AS card, cards[pos].quantity AS quantity
        FROM (SELECT *, unnest(CASE WHEN len(cards) > 0 THEN range(1, len(cards) + 1) ELSE [0] END) AS pos FROM picks))
    SELECT *, CASE WHEN card <> '' THEN count(DISTINCT player) OVER (PARTITION BY hero, card)
                                        / count(*) FILTER (pos = 1) OVER (PARTITION BY hero) END AS card_share
    FROM lines"""

DECKLIST_OPTIONS = f"""
    SELECT facet, choice, count(*) AS decklists
    FROM (SELECT unnest(['tournament', 'hero', 'player']) AS facet, unnest([tournament, hero, player]) AS choice
          FROM {_CATALOGUE} WHERE decklist_url <> '')
    GROUP BY facet, choice"""

FIRST_DECKLIST = f"""
    SELECT player, hero, decklist_url, tournament, len(cards)::INT AS card_lines
    FROM {_CATALOGUE} LEFT JOIN deck_lists USING (decklist_url)
    WHERE decklist_url <> ''
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY first_seen) = 1"""

_ENTRIES = "(SELECT decklist_url, unnest(cards) AS entry FROM deck_lists)"
_COPIES = "coalesce(TRY_CAST(regexp_extract(entry.quantity, '^[0-9]{1,3}$') AS INT), 0)"
_DECK_CARDS = f"""(
    SELECT decklist_url, entry.card AS card, sum({_COPIES}) AS copies
    FROM {_ENTRIES} WHERE entry.card <> '' GROUP BY 1, 2)"""

CARD_USAGE_BY_HERO = f"""
    WITH held AS (SELECT * FROM (SELECT DISTINCT hero, decklist_url FROM {SIDES} WHERE hero <> '')
                  JOIN {_DECK_CARDS} USING (decklist_url)),
    totals AS (SELECT hero, count(DISTINCT decklist_url) AS all_decks FROM held GROUP BY hero)
    SELECT hero, card, count(*) AS decks, count(*) / all_decks AS deck_share, sum(copies)::BIGINT AS copies
    FROM held JOIN totals USING (hero) GROUP BY hero, card, all_decks"""

CARD_MONTHLY_TREND = f"""
    WITH played AS (SELECT DISTINCT {_MONTH}, hero, decklist_url FROM {SIDES}
                    WHERE hero <> '' AND played_at IS NOT NULL),
    held AS (SELECT * FROM played JOIN {_DECK_CARDS} USING (decklist_url)),
    totals AS (SELECT month, hero, count(DISTINCT decklist_url) AS all_decks FROM held GROUP BY month, hero)
    SELECT month, hero, card, count(*) AS decks, count(*) / all_decks AS deck_share
    FROM held JOIN totals USING (month, hero) GROUP BY month, hero, card, all_decks"""

HERO_PITCH_PROFILE = f"""
    WITH held AS (
        SELECT hero, decklist_url, entry.section AS section, {_COPIES} AS copies
        FROM (SELECT DISTINCT hero, decklist_url FROM {SIDES} WHERE hero <> '') JOIN {_ENTRIES} USING (decklist_url)
        WHERE entry.card <> '' AND starts_with(entry.section, 'Pitch')),
    totals AS (SELECT hero, count(DISTINCT decklist_url) AS decks, sum(copies) AS all_copies FROM held GROUP BY hero)
    SELECT hero, section, sum(copies) / decks AS mean_copies, sum(copies) / nullif(all_copies, 0) AS share
    FROM held JOIN totals USING (hero) GROUP BY hero, section, decks, all_copies"""

CARD_WIN_RATES = f"""
    WITH deck_cards AS {_DECK_CARDS},
    kept AS (SELECT hero, decklist_url, win FROM {SIDES_ONCE}
             WHERE outcome > 0 AND hero <> '' AND opponent <> 'None'
               AND decklist_url IN (SELECT decklist_url FROM deck_cards)),
    totals AS (SELECT hero, count(*) AS all_matches, sum(win) AS all_wins FROM kept GROUP BY hero)
    SELECT hero, card, count(*) AS matches_with, sum(win)::BIGINT AS wins_with,
           100 * wins_with / matches_with AS win_rate_with,
           100 * (all_wins - wins_with) / nullif(all_matches - matches_with, 0) AS win_rate_without
    FROM kept JOIN deck_cards USING (decklist_url) JOIN totals USING (hero)
    GROUP BY hero, card, all_matches, all_wins"""

DECK_REVISIONS = f"""
    WITH deck_cards AS {_DECK_CARDS},
    revised AS (
        SELECT player, hero, match_id, side, played_at,
               lag(decklist_url) OVER (PARTITION BY player, hero ORDER BY played_at, match_id, side) AS old_deck,
               decklist_url AS new_deck
        FROM {SIDES_ONCE}
        WHERE played_at IS NOT NULL AND player <> 'None' AND hero <> ''
          AND decklist_url IN (SELECT decklist_url FROM deck_cards)
        QUALIFY old_deck <> new_deck)
    SELECT player, hero, match_id, side, played_at, old_deck, new_deck, card,
           (max(copies) FILTER (decklist_url = old_deck))::BIGINT AS old_copies,
           (max(copies) FILTER (decklist_url = new_deck))::BIGINT AS new_copies
    FROM (SELECT *, unnest([old_deck, new_deck]) AS decklist_url FROM revised) JOIN deck_cards USING (decklist_url)
    GROUP BY ALL HAVING old_copies IS DISTINCT FROM new_copies"""

PLAYER_MATCHUP_GAPS = f"""
    WITH judged AS (
        SELECT *, coalesce((sum(win) OVER field - sum(win) OVER own)
                           / nullif(count(*) OVER field - count(*) OVER own, 0), 0.5) AS expectation
        FROM {SIDES_ONCE}
        WHERE outcome > 0 AND player <> opponent AND 'None' NOT IN (player, opponent)
          AND hero <> opponent_hero AND '' NOT IN (hero, opponent_hero)
        WINDOW field AS (PARTITION BY hero, opponent_hero), own AS (PARTITION BY hero, opponent_hero, player))
    SELECT player, opponent_hero, count(*) AS match_count, sum(win)::BIGINT AS wins, sum(expectation) AS expected_wins
    FROM judged GROUP BY 1, 2"""

KNOCKOUT_BRACKETS = f"""
    WITH RECURSIVE seats AS {SIDES_ONCE},
    rounds AS (
        SELECT tournament_id, round_num, count(*) AS stage, list_sort(list(player)) AS names,
               list_sort(list(player) FILTER (win = 1)) AS winners, bool_and(outcome > 0) AS decided
        FROM seats GROUP BY 1, 2),
    chain AS (
        (SELECT * FROM rounds QUALIFY stage = 2 AND round_num = max(round_num) OVER (PARTITION BY tournament_id))
        UNION ALL
        SELECT rounds.* FROM rounds JOIN chain
        ON rounds.tournament_id = chain.tournament_id AND rounds.round_num::BIGINT + 1 = chain.round_num
        WHERE rounds.decided AND rounds.winners = chain.names)
    SELECT tournament_id, match_id, round_num, stage, CASE WHEN win = 1 THEN player END AS winner,
           CASE WHEN win = 1 THEN hero END AS winning_hero, CASE WHEN win = 1 THEN decklist_url END AS winning_deck,
           (SELECT min(match_id) FROM seats AS later
            WHERE later.tournament_id = seats.tournament_id AND later.round_num = seats.round_num::BIGINT + 1
              AND later.player = seats.player) AS next_match_id
    FROM seats JOIN chain USING (tournament_id, round_num)
    WHERE side = greatest(outcome, 1) AND tournament_id IN (SELECT tournament_id FROM chain WHERE stage = 4)"""

MATCH_UPSERT = """
    SELECT * FROM (SELECT * FROM match_log UNION ALL BY NAME SELECT * FROM match_rescrapes)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY scraped_at DESC, rescrape_id DESC NULLS LAST) = 1"""

INCREMENTAL_MATCHUPS = _build_records_query(
    "hero, opponent_hero", build_sides_subquery(f"({MATCH_UPSERT})")
)

CUT_CHANCES = f"""
    WITH bracket AS ({KNOCKOUT_BRACKETS}),
    all_sides AS {SIDES_ONCE},
    formats AS (
        SELECT tournament_id, min(round_num) - 1 AS swiss_rounds, max(stage) AS cut_size FROM bracket GROUP BY 1),
    standings AS (
        SELECT DISTINCT tournament_id, swiss_rounds, cut_size, round_num, player
        FROM all_sides JOIN formats USING (tournament_id) WHERE round_num <= swiss_rounds AND player != 'None'),
    records AS (
        SELECT standings.*, sum(win) FILTER (own.round_num <= standings.round_num)::BIGINT AS wins,
               bool_or(match_id IN (SELECT match_id FROM bracket)) AS is_in_bracket
        FROM standings JOIN all_sides AS own USING (tournament_id, player) GROUP BY ALL)
    SELECT swiss_rounds, cut_size, round_num, wins, count(*) AS standings,
           count(*) FILTER (is_in_bracket) AS made_cut, avg(is_in_bracket::INT) AS chance
    FROM records GROUP BY ALL"""

# Unlike the job, this takes every mark for an accent, which is right for the Latin, Greek and Cyrillic scripts only.
_NAME_KEY = r"regexp_replace(lower(strip_accents(player)), '[^\p{L}\p{N}]', '', 'g')"


def _build_canonical_names_subquery(column: str, key: str, wanted: str) -> str:
    return f"""(
        SELECT {column}, first({column}) OVER (PARTITION BY {key} ORDER BY matches DESC, {column}) AS main_{column}
        FROM (SELECT {column}, count(DISTINCT match_id) AS matches FROM seats WHERE {wanted} GROUP BY 1))"""


ARCHIVE_CLEANING_JOB = f"""
    WITH corrected AS (SELECT * EXCLUDE (rescrape_id) FROM ({MATCH_UPSERT})),
    seats AS {build_sides_subquery("corrected")},
    names AS {_build_canonical_names_subquery("player", _NAME_KEY, f"player != 'None' AND {_NAME_KEY} != ''")},
    heroes AS {_build_canonical_names_subquery("hero", "lower(hero)", "hero != ''")},
    merged_names AS (
        SELECT * FROM names WHERE main_player NOT IN (
            SELECT main_player FROM seats JOIN names USING (player)
            GROUP BY main_player, tournament_id, round_num HAVING count(DISTINCT player) > 1)),
    deck_heroes AS (
        SELECT decklist_url, min(card) AS deck_hero
        FROM (SELECT decklist_url, unnest(cards, recursive := true) FROM deck_lists)
        WHERE section = 'Hero/Equipment' AND card IN (SELECT main_hero FROM heroes)
        GROUP BY 1 HAVING count(DISTINCT card) = 1),
    mended AS (
        SELECT match_id, side, win, coalesce(main_player, player) AS name, coalesce(main_hero, deck_hero, '') AS hero
        FROM seats LEFT JOIN merged_names USING (player) LEFT JOIN heroes USING (hero)
        LEFT JOIN deck_heroes USING (decklist_url)),
    repaired AS (
        SELECT corrected.* REPLACE (
            one.name AS p1_name, one.hero AS p1_hero, two.name AS p2_name, two.hero AS p2_hero,
            CASE WHEN one.win = 1 THEN one.name WHEN two.win = 1 THEN two.name END AS winner)
        FROM corrected JOIN mended AS one USING (match_id) JOIN mended AS two USING (match_id)
        WHERE one.side = 1 AND two.side = 2)
    SELECT *, match_id IN (SELECT match_id FROM (FROM repaired EXCEPT FROM corrected)) AS repaired FROM repaired"""
