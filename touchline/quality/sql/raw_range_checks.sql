WITH checked (table_name, column_name, low, high) AS (
    VALUES ('games', 'date', NULL, NULL), ('appearances', 'date', NULL, NULL), ('game_events', 'date', NULL, NULL),
           ('player_valuations', 'date', NULL, NULL), ('games', 'season', 1900, 2100),
           ('appearances', 'minutes_played', 0, 130), ('game_events', 'minute', 0, 130)
)
SELECT table_name, column_name, load_no, count(*) FILTER (verdict = 'blank') AS blank_rows,
       count(*) FILTER (verdict = 'unreadable') AS unreadable_rows,
       count(*) FILTER (verdict = 'stray') AS out_of_range_rows,
       count(*) FILTER (verdict = 'good') AS good_rows
FROM (
    SELECT *, CASE WHEN as_text(cell) IS NULL THEN 'blank'
                   WHEN if(column_name = 'date', as_date(cell) IS NULL, as_integer(cell) IS NULL) THEN 'unreadable'
                   WHEN as_integer(cell) NOT BETWEEN low AND high THEN 'stray'
                   ELSE 'good'
              END AS verdict
    FROM raw_cells
    JOIN checked USING (table_name, column_name)
)
GROUP BY ALL
