SELECT g.*,
       CASE WHEN game_id IS NULL OR game_id NOT BETWEEN 0 AND 2147483647 THEN ['E10', 'game_id']
            WHEN game_date IS NULL THEN ['E04', 'date']
            WHEN season IS NULL OR season NOT BETWEEN 1900 AND 2100 THEN ['E09', 'season']
            WHEN c.competition_id IS NULL THEN ['E07', 'competition_id']
            WHEN h.club_id IS NULL THEN ['E07', 'home_club_id']
            WHEN a.club_id IS NULL THEN ['E07', 'away_club_id']
            WHEN home_goals < 0 THEN ['E06', 'home_club_goals']
            WHEN away_goals < 0 THEN ['E06', 'away_club_goals']
       END AS fault
FROM (
    SELECT row_id, as_integer(game_id) AS game_id, as_text(competition_id) AS competition_id,
           as_integer(season) AS season, as_label(round) AS round, as_date(date) AS game_date,
           as_integer(home_club_id) AS home_club_id, as_integer(away_club_id) AS away_club_id,
           as_integer(home_club_goals) AS home_goals, as_integer(away_club_goals) AS away_goals,
           as_label(stadium) AS stadium, as_integer(attendance) AS crowd, as_label(referee) AS referee
    FROM raw_games
) g
LEFT JOIN silver_competitions c ON c.competition_id = g.competition_id
LEFT JOIN silver_clubs h ON h.club_id = g.home_club_id
LEFT JOIN silver_clubs a ON a.club_id = g.away_club_id
