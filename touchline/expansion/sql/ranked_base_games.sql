SELECT game_id, count(*) AS events, row_number() OVER (ORDER BY game_id) AS game_rank,
       sum(1 + count(*)) OVER (ORDER BY game_id) - (1 + count(*)) AS weight_before
FROM silver_games
JOIN silver_game_events USING (game_id)
GROUP BY game_id
