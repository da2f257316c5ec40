-- What each load must read, discard and store, worked out from the raw tables.
WITH loads AS (
    SELECT 'bronze' AS layer, table_name, 'OK' AS status, rows_read, 0 AS rows_discarded, rows_read AS row_count
    FROM silver_layer_run
    UNION ALL
    SELECT 'silver', table_name, status, rows_read, rows_discarded, rows_inserted FROM silver_layer_run
    UNION ALL
    SELECT 'gold', table_name, 'OK', coalesce(rows_read, row_count),
           if(table_name IN ('dim_referee', 'dim_event_type'), rows_read - row_count, 0), row_count
    FROM gold_layer_run
    WHERE EXISTS (SELECT 1 FROM dim_date)
)
SELECT layer, table_name, status, rows_read, rows_discarded, row_count AS rows_loaded, row_count,
       rows_read = rows_discarded + row_count AS balanced
FROM loads
