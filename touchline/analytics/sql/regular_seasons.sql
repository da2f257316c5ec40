SELECT player_id, season, age, CAST(sum(minutes) AS BIGINT) AS minutes, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(a.goals + assists) AS BIGINT) AS output
FROM agg_player_season a
GROUP BY ALL
HAVING sum(a.minutes) > 900
