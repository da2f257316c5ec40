WITH keyed AS (
    SELECT 'competitions' AS table_name, row_id, as_text(competition_id) AS business_key FROM raw_competitions
    UNION ALL SELECT 'clubs', row_id, CAST(as_integer(club_id) AS VARCHAR) FROM raw_clubs
    UNION ALL SELECT 'players', row_id, CAST(as_integer(player_id) AS VARCHAR) FROM raw_players
    UNION ALL SELECT 'games', row_id, CAST(as_integer(game_id) AS VARCHAR) FROM raw_games
    UNION ALL SELECT 'appearances', row_id, as_text(appearance_id) FROM raw_appearances
    UNION ALL SELECT 'game_events', row_id, as_text(game_event_id) FROM raw_game_events
    UNION ALL SELECT 'player_valuations', row_id, as_integer(player_id) || '|' || as_date(date)
    FROM raw_player_valuations
)
SELECT table_name, business_key, count(*) AS copies, count(DISTINCT content) AS versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM keyed
JOIN (SELECT table_name, row_id, list(cell ORDER BY column_name) AS content FROM raw_cells GROUP BY ALL)
    USING (table_name, row_id)
WHERE business_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
