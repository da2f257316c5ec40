WITH cloned AS (
    SELECT ['games', 'dim_match'] AS table_names, count(*) AS clones FROM expand_games
    UNION ALL SELECT ['game_events', 'fact_match_events'], count(*) FROM expand_game_events
    UNION ALL SELECT ['appearances', 'fact_player_performance'], count(*) FROM expand_appearances
    UNION ALL SELECT ['player_valuations', 'fact_market_valuations'], count(*) FROM expand_valuations
)
SELECT unnest(coalesce(table_names, [s.table_name])) AS table_name, rows_inserted AS real_rows,
       coalesce(clones, 0) AS synthetic_rows, rows_inserted + coalesce(clones, 0) AS total_rows
FROM silver_layer_run s
LEFT JOIN cloned ON table_names[1] = s.table_name
