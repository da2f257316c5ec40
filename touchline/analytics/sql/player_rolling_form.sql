SELECT appearance_id, player_id, game_date, row_number() OVER career AS appearance_no,
       CAST(sum(goals) OVER (career ROWS 4 PRECEDING) AS BIGINT) AS last5_goals,
       CAST(sum(minutes_played) OVER (career ROWS 4 PRECEDING) AS BIGINT) AS last5_minutes,
       CAST(sum(goals) OVER career AS BIGINT) AS career_goals,
       CAST(sum(minutes_played) OVER career AS BIGINT) AS career_minutes
FROM silver_appearances
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id, appearance_id)
