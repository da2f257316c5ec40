SELECT table_name, if(rows_read = 0, 'BRONCE_VACIO', 'OK') AS status, rows_read, rows_rejected,
       rows_read - rows_rejected AS rows_transformed, rows_read - rows_rejected - rows_inserted AS rows_duplicate,
       rows_read - rows_inserted AS rows_discarded, rows_inserted
FROM (
    SELECT table_name, count(row_id) AS rows_read, count(fault) AS rows_rejected,
           count(DISTINCT business_key) FILTER (fault IS NULL) AS rows_inserted
    FROM entity_names LEFT JOIN judged_rows USING (table_name)
    GROUP BY table_name
)
