WITH seasons AS (
    SELECT player_id, CAST(year(game_date - INTERVAL 6 MONTH) AS INTEGER) AS season, count(*) AS matches,
           CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists,
           CAST(sum(minutes_played) AS BIGINT) AS minutes,
           coalesce(sum(a.goals) * 90 / nullif(sum(minutes_played), 0), 0) AS goals_per_90
    FROM silver_appearances a
    GROUP BY ALL
)
SELECT *, lag(season) OVER career AS previous_season, lag(goals_per_90) OVER career AS previous_goals_per_90,
       goals - lag(goals) OVER career AS goals_change, minutes - lag(minutes) OVER career AS minutes_change
FROM seasons
WINDOW career AS (PARTITION BY player_id ORDER BY season)
