SELECT game_id, competition_id, referee, home_club_id, h.name AS home_club_name, away_club_id, a.name AS away_club_name,
       CAST(strftime(game_date, '%Y%m%d') AS INTEGER) AS date_key, season, round, game_date, home_club_goals,
       away_club_goals, stadium, attendance, false AS is_synthetic
FROM silver_games
JOIN silver_clubs h ON h.club_id = home_club_id
JOIN silver_clubs a ON a.club_id = away_club_id
