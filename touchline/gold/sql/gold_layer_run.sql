WITH stored AS (
    SELECT 'dim_date' AS table_name, date_key FROM dim_date
    UNION ALL SELECT 'dim_competition', NULL FROM dim_competition
    UNION ALL SELECT 'dim_club', NULL FROM dim_club
    UNION ALL SELECT 'dim_player', NULL FROM dim_player
    UNION ALL SELECT 'dim_referee', NULL FROM dim_referee
    UNION ALL SELECT 'dim_event_type', NULL FROM dim_event_type
    UNION ALL SELECT 'dim_match', date_key FROM dim_match
    UNION ALL SELECT 'fact_match_events', date_key FROM fact_match_events
    UNION ALL SELECT 'fact_player_performance', date_key FROM fact_player_performance
    UNION ALL SELECT 'fact_market_valuations', date_key FROM fact_market_valuations
),
sources (table_name, source) AS (
    VALUES ('dim_date', NULL), ('dim_competition', 'competitions'), ('dim_club', 'clubs'), ('dim_player', 'players'),
           ('dim_referee', 'games'), ('dim_event_type', 'game_events'), ('dim_match', 'games'),
           ('fact_match_events', 'game_events'), ('fact_player_performance', 'appearances'),
           ('fact_market_valuations', 'player_valuations')
)
SELECT t.table_name, s.rows_inserted AS rows_read, count(r.table_name) AS row_count,
       min(date_key) AS min_date_key, max(date_key) AS max_date_key
FROM sources t
LEFT JOIN silver_layer_run s ON s.table_name = t.source
LEFT JOIN (SELECT * FROM stored WHERE EXISTS (SELECT 1 FROM dim_date)) r ON r.table_name = t.table_name
GROUP BY ALL
