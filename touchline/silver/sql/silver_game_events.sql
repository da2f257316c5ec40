SELECT game_event_id, game_id, game_date, CAST(minute AS INTEGER) AS minute, type, club_id, p.player_id, description,
       CAST(TRY_CAST(player_in_id AS INTEGER) AS BIGINT) AS player_in_id,
       CAST(TRY_CAST(player_assist_id AS INTEGER) AS BIGINT) AS player_assist_id,
       'real' AS origin
FROM judged_game_events e
LEFT JOIN silver_players p ON p.player_id = e.player_id
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY game_event_id ORDER BY row_id DESC) = 1
