-- What the suite reports on a correct load.
WITH kinds (check_kind, table_names) AS (
    VALUES ('orphans', ['clubs', 'players', 'games', 'appearances', 'game_events', 'player_valuations',
                        'fact_match_events', 'fact_player_performance', 'fact_market_valuations']),
           ('dups', ['games', 'appearances', 'game_events', 'player_valuations', 'dim_match', 'dim_player',
                     'fact_match_events', 'fact_player_performance', 'fact_market_valuations']),
           ('nulls', ['games', 'appearances', 'game_events', 'player_valuations']),
           ('invalid', ['games', 'appearances', 'game_events', 'player_valuations']),
           ('range', ['appearances', 'game_events']),
           ('partition', ['fact_match_events'])
)
SELECT check_kind, table_name, rows_checked, CAST(0 AS BIGINT) AS failures, true AS passed
FROM (SELECT check_kind, unnest(table_names) AS table_name FROM kinds)
JOIN (
    SELECT table_name, rows_inserted AS rows_checked FROM silver_layer_run
    UNION ALL
    SELECT table_name, row_count FROM gold_layer_run
) USING (table_name)
