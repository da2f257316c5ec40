SELECT game_event_id, CAST(strftime(e.game_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(e.game_date) AS INTEGER) AS event_year, game_id, competition_id, club_id, e.player_id,
       p.player_id AS assist_player_id, referee, type AS event_type, minute,
       CASE WHEN minute IS NOT NULL THEN least(minute // 15, 6) END AS slot,
       club_id = home_club_id AS is_home, false AS is_synthetic
FROM silver_game_events e
JOIN silver_games USING (game_id)
LEFT JOIN silver_players p ON p.player_id = e.player_assist_id
