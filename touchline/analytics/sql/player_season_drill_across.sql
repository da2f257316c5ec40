WITH mentions AS (
    SELECT player_id, date_key, 'appearance' AS kind, minutes_played, goals FROM fact_player_performance
    UNION ALL BY NAME
    SELECT player_id, date_key, 'event ' || event_type AS kind FROM fact_match_events
    UNION ALL BY NAME
    SELECT assist_player_id AS player_id, date_key, 'assist' AS kind FROM fact_match_events
    UNION ALL BY NAME
    SELECT player_id, date_key, 'valuation' AS kind, market_value_in_eur FROM fact_market_valuations
)
SELECT player_id, (date_key - 700) // 10000 AS season, count(*) FILTER (kind = 'appearance') AS appearances,
       CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
       count(*) FILTER (kind = 'event Goals') AS goal_events, count(*) FILTER (kind = 'event Cards') AS card_events,
       count(*) FILTER (kind = 'assist') AS assist_events, count(*) FILTER (kind = 'valuation') AS valuations,
       arg_max(market_value_in_eur, date_key) FILTER (market_value_in_eur IS NOT NULL) AS last_value
FROM mentions
WHERE player_id IS NOT NULL
GROUP BY ALL
