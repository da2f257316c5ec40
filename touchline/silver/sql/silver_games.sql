SELECT game_id, competition_id, CAST(season AS INTEGER) AS season, round, game_date, home_club_id, away_club_id,
       CAST(if(home_goals <= 32767, home_goals, 0) AS INTEGER) AS home_club_goals,
       CAST(if(away_goals <= 32767, away_goals, 0) AS INTEGER) AS away_club_goals,
       stadium, CASE WHEN crowd BETWEEN 0 AND 2147483647 THEN CAST(crowd AS INTEGER) END AS attendance,
       referee, 'real' AS origin
FROM judged_games
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY row_id DESC) = 1
