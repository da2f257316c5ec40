SELECT competition_id, season, count(*) AS matches,
       count(*) FILTER (home_club_goals > away_club_goals) AS home_wins,
       count(*) FILTER (home_club_goals = away_club_goals) AS draws,
       count(*) FILTER (home_club_goals < away_club_goals) AS away_wins,
       CAST(CAST((sum(home_club_goals) * 2000 + matches) // (2 * matches) AS BIGINT) * 0.001 AS DECIMAL(9, 3))
           AS avg_home_goals,
       CAST(CAST((sum(away_club_goals) * 2000 + matches) // (2 * matches) AS BIGINT) * 0.001 AS DECIMAL(9, 3))
           AS avg_away_goals
FROM silver_games
GROUP BY competition_id, season
