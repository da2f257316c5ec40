SELECT 900000000 + (pass_no - 1) * base_games + game_rank AS game_id, CAST(pass_no AS INTEGER) AS pass_no,
       g.game_id AS source_game_id, g.* EXCLUDE (game_id, origin), 'sintetico' AS origin
FROM (SELECT *, unnest(generate_series(1, full_passes + 1)) AS pass_no FROM expansion_plan)
JOIN ranked_base_games b ON game_rank <= if(pass_no <= full_passes, base_games, partial_games)
JOIN silver_games g ON g.game_id = b.game_id
