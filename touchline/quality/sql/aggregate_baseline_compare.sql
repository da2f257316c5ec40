SELECT baseline, aggregate_name, measure, stored.total AS baseline_total, present.total AS current_total,
       CAST(present.total - stored.total AS DECIMAL(28, 2)) AS difference, present.total = stored.total AS unchanged
FROM (
    SELECT 'earlier' AS baseline, * FROM baseline_aggregate_refresh
    UNION ALL
    SELECT 'before_expansion', * FROM aggregate_refresh
) stored
JOIN aggregate_refresh present USING (aggregate_name, measure)
