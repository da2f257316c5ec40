SELECT 'SYN-' || pass_no || '-' || e.game_event_id AS game_event_id, g.game_id, g.game_date, minute AS source_minute,
       type, club_id, player_id, description, player_in_id, player_assist_id, g.origin
FROM expand_games g
JOIN silver_game_events e ON e.game_id = g.source_game_id
