SELECT season, matches, goals, goals / matches AS goals_per_match, avg_attendance, clubs,
       coalesce(players, 0) AS players,
       market_value
FROM (
    SELECT season, count(*) AS matches, CAST(sum(home_club_goals + away_club_goals) AS BIGINT) AS goals,
           avg(attendance) AS avg_attendance
    FROM silver_games
    GROUP BY season
)
JOIN (SELECT season, count(DISTINCT club_id) AS clubs FROM match_sides GROUP BY season) USING (season)
JOIN (SELECT season, CAST(sum(squad_value) AS DECIMAL(24, 2)) AS market_value FROM agg_club_season GROUP BY season)
    USING (season)
LEFT JOIN (
    SELECT season, count(DISTINCT player_id) AS players
    FROM silver_appearances JOIN silver_games USING (game_id) GROUP BY season
) USING (season)
