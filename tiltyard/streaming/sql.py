"""DuckDB reference queries for the streaming jobs' final tables. Tests compare each job's output with its query."""

from tiltyard.plans.archive.sql import COUNTS, HERO_STATS, ONCE, SIDES, SIDES_ONCE

STREAM_MATCH_DEDUP = f"SELECT * FROM {ONCE}"
STREAM_HERO_STATS = f"SELECT * EXCLUDE (rank) FROM ({HERO_STATS})"

STREAM_ROLLING_HERO_WINDOW = f"""
    SELECT to_timestamp(epoch(monday - to_weeks(weeks_back))) AS window_start, hero, count(*) AS appearances, {COUNTS}
    FROM (SELECT hero, win, loss, date_trunc('week', make_timestamp(epoch_us(played_at))) AS monday,
                 unnest([0, 1, 2, 3]) AS weeks_back
          FROM {SIDES} WHERE played_at IS NOT NULL)
    GROUP BY 1, 2"""

STREAM_PLAYER_FORM = f"""
    SELECT player, count(*) AS match_count,
           right(string_agg(CASE win WHEN 1 THEN 'W' ELSE 'L' END, '' ORDER BY played_at, match_id), 10) AS form,
           last(hero ORDER BY played_at, match_id) AS last_hero, max(played_at) AS last_played_at
    FROM {SIDES_ONCE}
    WHERE outcome > 0 AND player <> opponent AND 'None' NOT IN (player, opponent) AND played_at IS NOT NULL
    GROUP BY player"""

STREAM_DECKLIST_CATALOGUE = f"""
    SELECT player, hero, decklist_url, max(match_id) AS last_match_id, arg_max(tournament, match_id) AS tournament,
           max(len(cards))::INT AS card_lines
    FROM {SIDES} LEFT JOIN deck_lists USING (decklist_url)
    WHERE decklist_url <> '' GROUP BY 1, 2, 3"""

STREAM_RESULT_CORRECTIONS = f"""
    SELECT rescrape_id, match_id, logged.tournament_id, logged.winner AS old_winner, again.winner AS new_winner
    FROM match_rescrapes again JOIN {ONCE} logged USING (match_id)
    WHERE epoch_us(again.scraped_at) - epoch_us(logged.scraped_at) BETWEEN 1 AND 168 * 3600000000
      AND again.winner IS DISTINCT FROM logged.winner"""
