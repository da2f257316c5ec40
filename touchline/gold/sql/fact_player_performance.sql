SELECT appearance_id, CAST(strftime(a.game_date, '%Y%m%d') AS INTEGER) AS date_key, game_id, player_id,
       player_club_id AS club_id, competition_id, goals, assists, yellow_cards, red_cards, minutes_played,
       false AS is_synthetic
FROM silver_appearances a
JOIN silver_games USING (game_id)
