SELECT coalesce(['0-14', '15-29', '30-44', '45-59', '60-74', '75-89', '90+'][slot + 1], 'unknown') AS slot_label,
       slot, count(*) AS total_events
FROM fact_match_events
GROUP BY slot
