SELECT competition_id, event_type, slot, count(*) AS total_events
FROM fact_match_events
WHERE minute IS NOT NULL
GROUP BY ALL
