SELECT *, 100 * total_events / sum(total_events) OVER (PARTITION BY competition_id, season, event_type) AS pct_of_type,
       100 * total_events / sum(total_events) OVER (PARTITION BY competition_id, season) AS pct_of_total
FROM (
    SELECT competition_id, (date_key - 700) // 10000 AS season, event_type, slot, count(*) AS total_events,
           count(*) FILTER (is_home) AS home_events
    FROM fact_match_events
    WHERE slot IS NOT NULL
    GROUP BY ALL
)
