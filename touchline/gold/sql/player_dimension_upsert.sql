SELECT player_id,
       CASE WHEN player_id NOT IN (SELECT player_id FROM baseline_dim_player) THEN 'inserted'
            WHEN player_id IN (SELECT player_id
                FROM (SELECT * FROM dim_player EXCEPT SELECT * FROM baseline_dim_player))
                THEN 'updated'
            ELSE 'unchanged'
       END AS action,
       * EXCLUDE (player_id)
FROM dim_player
