SELECT table_name, CAST(year AS INTEGER) AS year, count(*) AS size, list(content ORDER BY content) AS contents
FROM (
    SELECT 'competitions' AS table_name, 0 AS year, to_json(t) AS content FROM silver_competitions t
    UNION ALL SELECT 'clubs', 0, to_json(t) FROM silver_clubs t
    UNION ALL SELECT 'players', 0, to_json(t) FROM silver_players t
    UNION ALL SELECT 'games', year(game_date), to_json(t) FROM silver_games t
    UNION ALL SELECT 'appearances', year(game_date), to_json(t) FROM silver_appearances t
    UNION ALL SELECT 'game_events', year(game_date), to_json(t) FROM silver_game_events t
    UNION ALL SELECT 'player_valuations', year(valuation_date), to_json(t) FROM silver_player_valuations t
)
GROUP BY ALL
