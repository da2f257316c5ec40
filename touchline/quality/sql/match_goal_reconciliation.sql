SELECT *
FROM (
    SELECT game_id, side, club_id, scored AS score_goals,
           CASE WHEN game_id IN (SELECT game_id FROM silver_game_events) THEN (
               SELECT count(*) FROM silver_game_events e
               WHERE e.game_id = s.game_id AND e.club_id = s.club_id AND type = 'Goals'
           ) END AS event_goals,
           CASE WHEN game_id IN (SELECT game_id FROM silver_appearances) THEN (
               SELECT CAST(coalesce(sum(goals), 0) AS BIGINT) FROM silver_appearances a
               WHERE a.game_id = s.game_id AND a.player_club_id = s.club_id
           ) END AS player_goals
    FROM match_sides s
)
WHERE event_goals IS DISTINCT FROM score_goals OR player_goals IS DISTINCT FROM score_goals
