SELECT type AS event_type, least(minute // 15, 6) AS slot,
       CAST(year(game_date - INTERVAL 6 MONTH) AS INTEGER) AS season,
       count(*) AS total_events
FROM silver_game_events
WHERE minute IS NOT NULL
GROUP BY ALL
