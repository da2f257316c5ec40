WITH held AS (
    SELECT *, max(row_id) FILTER (fault IS NULL) OVER (PARTITION BY table_name, business_key) AS held_row_id
    FROM judged_rows
),
histories AS (
    SELECT table_name, business_key, held_row_id AS row_id, min(load_no) FILTER (fault IS NULL) AS first_load_no,
           count(*) FILTER (fault IS NULL) - 1 AS superseded_versions,
           count(*) FILTER (held.row_id > held_row_id) AS rejected_later
    FROM held
    GROUP BY table_name, business_key, held_row_id
),
origins AS (
    SELECT 'competitions' AS table_name, row_id, load_no, source_file FROM raw_competitions
    UNION ALL SELECT 'clubs', row_id, load_no, source_file FROM raw_clubs
    UNION ALL SELECT 'players', row_id, load_no, source_file FROM raw_players
    UNION ALL SELECT 'games', row_id, load_no, source_file FROM raw_games
    UNION ALL SELECT 'appearances', row_id, load_no, source_file FROM raw_appearances
    UNION ALL SELECT 'game_events', row_id, load_no, source_file FROM raw_game_events
    UNION ALL SELECT 'player_valuations', row_id, load_no, source_file FROM raw_player_valuations
)
SELECT table_name, business_key, row_id, load_no, source_file, first_load_no, superseded_versions, rejected_later
FROM histories
JOIN origins USING (table_name, row_id)
