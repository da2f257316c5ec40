SELECT coalesce(g.competition_id, '') AS competition_id, coalesce(g.season, 0) AS season, count(*) AS appearances,
       count(DISTINCT player_id) AS players, count(DISTINCT game_id) AS matches
FROM silver_appearances
JOIN silver_games g USING (game_id)
GROUP BY CUBE (g.competition_id, g.season)
HAVING count(*) > 0
