SELECT strftime(time_bucket(INTERVAL 15 MINUTE, loaded_at), '%Y-%m-%d %H:%M') AS window_start, count(*) AS rows_read,
       count(*) - count(fault) AS rows_valid, count(*) FILTER (fault[1] = 'E10') AS bad_keys,
       count(*) FILTER (fault[1] = 'E04') AS bad_dates, count(*) FILTER (fault[1] = 'E07') AS orphans,
       count(*) FILTER (fault[1] = 'E06') AS bad_minutes, count(fault) / count(*) AS reject_rate
FROM judged_game_events
GROUP BY window_start
