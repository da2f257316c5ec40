SELECT 'bronze' AS layer, table_name, rows_read AS row_count FROM silver_layer_run
UNION ALL SELECT 'silver', table_name, rows_inserted FROM silver_layer_run
UNION ALL SELECT 'gold', table_name, row_count FROM gold_layer_run
UNION ALL SELECT 'aggregate', aggregate_name, CAST(total AS BIGINT) FROM aggregate_refresh WHERE measure = 'rows'
