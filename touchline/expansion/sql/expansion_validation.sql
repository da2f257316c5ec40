-- What the checks report on a correct expansion, which can fall short only in volume.
WITH kinds (check_kind, table_names) AS (
    VALUES ('marks', ['games', 'appearances', 'game_events', 'player_valuations']),
           ('orphans', ['games', 'appearances', 'game_events', 'player_valuations', 'dim_match',
                        'fact_match_events', 'fact_player_performance', 'fact_market_valuations']),
           ('isolation', ['appearances', 'game_events', 'fact_match_events', 'fact_player_performance']),
           ('slot', ['fact_match_events'])
),
checks AS (
    SELECT check_kind, table_name, total_rows AS rows_checked, synthetic_rows, 0 AS failures
    FROM (
        SELECT check_kind, unnest(table_names) AS table_name FROM kinds
        UNION ALL
        SELECT 'real_rows', table_name FROM entity_names
    )
    JOIN expansion_run USING (table_name)
    UNION ALL
    SELECT 'volume', 'silver', CAST(sum(total_rows) AS BIGINT), CAST(sum(synthetic_rows) AS BIGINT),
           CAST(greatest((SELECT target_total FROM expansion_plan) - sum(total_rows), 0) AS BIGINT)
    FROM expansion_run
    JOIN entity_names USING (table_name)
)
SELECT *, failures = 0 AS passed FROM checks
