SELECT 'competitions' AS table_name, row_id, load_no, j.competition_id AS business_key, fault
FROM judged_competitions j JOIN raw_competitions USING (row_id)
UNION ALL
SELECT 'clubs', row_id, load_no, CAST(j.club_id AS VARCHAR), fault FROM judged_clubs j JOIN raw_clubs USING (row_id)
UNION ALL
SELECT 'players', row_id, load_no, CAST(j.player_id AS VARCHAR), fault
FROM judged_players j JOIN raw_players USING (row_id)
UNION ALL
SELECT 'games', row_id, load_no, CAST(j.game_id AS VARCHAR), fault FROM judged_games j JOIN raw_games USING (row_id)
UNION ALL
SELECT 'appearances', row_id, load_no, j.appearance_id, fault
FROM judged_appearances j JOIN raw_appearances USING (row_id)
UNION ALL
SELECT 'game_events', row_id, load_no, j.game_event_id, fault
FROM judged_game_events j JOIN raw_game_events USING (row_id)
UNION ALL
SELECT 'player_valuations', row_id, load_no, j.player_id || '|' || valuation_date, fault
FROM judged_player_valuations j JOIN raw_player_valuations USING (row_id)
