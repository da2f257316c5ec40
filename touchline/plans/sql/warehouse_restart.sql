SELECT 1 AS attempt, table_name, 'OK' AS status, rows_inserted AS row_count
FROM silver_layer_run
WHERE table_name IN ('competitions', 'clubs', 'players', 'games')
UNION ALL
SELECT 1, table_name, if(table_name = 'appearances', 'ERROR', 'NOT_RUN'), rows_inserted
FROM baseline_silver_layer_run
WHERE table_name IN ('appearances', 'game_events', 'player_valuations')
UNION ALL
SELECT 2, table_name, 'OK', rows_inserted FROM silver_layer_run
