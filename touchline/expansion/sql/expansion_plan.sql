WITH sizes AS (
    SELECT (SELECT CAST(sum(rows_inserted) AS BIGINT) FROM silver_layer_run) AS total_real,
           (SELECT count(*) // 20 FROM silver_appearances) AS appearance_quota,
           (SELECT count(*) FROM silver_player_valuations) AS valuation_quota,
           count(*) AS base_games, CAST(coalesce(sum(events), 0) AS BIGINT) AS base_events
    FROM ranked_base_games
),
passes AS (
    SELECT total_real, 3 * total_real AS target_total, appearance_quota, valuation_quota,
           greatest(target_total - total_real - appearance_quota - valuation_quota, 0) AS remaining_gap,
           base_games, base_events, coalesce(remaining_gap // nullif(base_games + base_events, 0), 0) AS full_passes
    FROM sizes
)
SELECT *, total_real + appearance_quota + valuation_quota + full_passes * (base_games + base_events)
          + partial_games + partial_events AS total_projected
FROM (
    SELECT passes.*, count(game_id) AS partial_games, CAST(coalesce(sum(events), 0) AS BIGINT) AS partial_events
    FROM passes
    LEFT JOIN ranked_base_games ON weight_before < remaining_gap - full_passes * (base_games + base_events)
    GROUP BY ALL
)
