WITH integer_cells AS (
    SELECT 'clubs' AS table_name, squad_size AS cell FROM raw_clubs
    UNION ALL SELECT 'players', height_in_cm FROM raw_players
    UNION ALL SELECT 'games', unnest([season, attendance, home_club_goals, away_club_goals]) FROM raw_games
    UNION ALL SELECT 'appearances', unnest([goals, assists, yellow_cards, red_cards, minutes_played])
    FROM raw_appearances
    UNION ALL SELECT 'game_events', unnest([minute, player_in_id, player_assist_id]) FROM raw_game_events
    UNION ALL SELECT 'player_valuations', current_club_id FROM raw_player_valuations
),
number_cells AS (
    SELECT 'clubs' AS table_name, average_age AS cell FROM raw_clubs
    UNION ALL SELECT 'players', market_value_in_eur FROM raw_players
    UNION ALL SELECT 'player_valuations', market_value_in_eur FROM raw_player_valuations
),
repairs AS (
    SELECT table_name, 'E09' AS rule_id FROM integer_cells WHERE as_text(cell) IS NOT NULL AND as_integer(cell) IS NULL
    UNION ALL
    SELECT table_name, 'E09' FROM number_cells WHERE as_text(cell) IS NOT NULL AND as_number(cell) IS NULL
    UNION ALL
    SELECT 'clubs', 'E07' FROM judged_clubs ANTI JOIN silver_competitions ON league_id = competition_id
    WHERE league_id IS NOT NULL
    UNION ALL
    SELECT 'players', 'E07' FROM judged_players ANTI JOIN silver_clubs USING (club_id) WHERE club_id IS NOT NULL
    UNION ALL
    SELECT 'game_events', 'E07' FROM judged_game_events ANTI JOIN silver_players USING (player_id)
    WHERE player_id IS NOT NULL
)
SELECT table_name, rule_id, count(*) AS affected FROM repairs GROUP BY ALL
UNION ALL
SELECT table_name, 'E05', rows_duplicate FROM silver_layer_run WHERE rows_duplicate > 0
