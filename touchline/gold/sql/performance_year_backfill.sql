WITH reloaded AS (SELECT * FROM fact_player_performance WHERE date_key >= 20230101 AND date_key < 20240101)
SELECT date_key // 10000 AS year, count(*) AS row_count, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(minutes_played) AS BIGINT) AS minutes
FROM (
    SELECT * FROM reloaded
    UNION ALL
    SELECT * FROM baseline_fact_player_performance ANTI JOIN reloaded USING (appearance_id)
)
GROUP BY ALL
