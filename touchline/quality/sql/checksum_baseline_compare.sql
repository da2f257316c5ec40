SELECT table_name, year, coalesce(earlier.size, 0) AS baseline_rows, coalesce(later.size, 0) AS current_rows,
       earlier.contents IS NOT DISTINCT FROM later.contents AS unchanged
FROM baseline_silver_contents earlier
FULL JOIN silver_contents later USING (table_name, year)
