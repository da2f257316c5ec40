-- Clubs, players and competitions need no parent, so the second run knows them all. Games are different:
-- one that the first run rejected is never tried again, and its later children stay orphans.
WITH first_run AS (SELECT table_name, business_key, fault IS NULL AS valid FROM baseline_judged_rows),
stored_games AS (
    SELECT business_key FROM first_run WHERE table_name = 'games' AND valid
    UNION
    SELECT business_key FROM judged_rows WHERE table_name = 'games' AND load_no > 4 AND fault IS NULL
),
lost_children AS (
    SELECT * FROM (
        SELECT 'appearances' AS table_name, row_id, game_id FROM judged_appearances
        UNION ALL
        SELECT 'game_events', row_id, game_id FROM judged_game_events
    )
    WHERE CAST(game_id AS VARCHAR) NOT IN (SELECT business_key FROM stored_games)
),
runs AS (
    SELECT 1 AS run_no, *, false AS was_stored FROM first_run
    UNION ALL
    SELECT 2, j.table_name, j.business_key, fault IS NULL AND lost.row_id IS NULL, old.business_key IS NOT NULL
    FROM judged_rows j
    LEFT JOIN lost_children lost ON lost.table_name = j.table_name AND lost.row_id = j.row_id
    LEFT JOIN (SELECT DISTINCT * FROM first_run WHERE valid) old
        ON old.table_name = j.table_name AND old.business_key = j.business_key
    WHERE load_no > 4
)
SELECT run_no, table_name, count(valid) AS rows_read, count(*) FILTER (NOT valid) AS rows_rejected,
       count(*) FILTER (valid) - count(DISTINCT business_key) FILTER (valid) AS rows_duplicate,
       count(DISTINCT business_key) FILTER (valid AND NOT was_stored) AS rows_inserted,
       count(DISTINCT business_key) FILTER (valid AND was_stored) AS rows_updated,
       CAST(sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY run_no) AS BIGINT) AS rows_stored
FROM (SELECT unnest([1, 2]) AS run_no, table_name FROM entity_names)
LEFT JOIN runs USING (run_no, table_name)
GROUP BY run_no, table_name
