SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_cells,
       CAST(coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0) AS BIGINT) AS blank_cells,
       count(cell) AS distinct_values, CAST(max(length(cell)) AS INTEGER) AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT table_name, column_name, cell, count(*) AS n FROM raw_cells GROUP BY ALL)
GROUP BY ALL
