SELECT player_id, competition_id, season, if(old.matches IS NULL, 'inserted', 'updated') AS action,
       fresh.* EXCLUDE (player_id, competition_id, season)
FROM (SELECT * FROM agg_player_season EXCEPT SELECT * FROM baseline_agg_player_season) fresh
LEFT JOIN baseline_agg_player_season old USING (player_id, competition_id, season)
UNION ALL BY NAME
SELECT player_id, competition_id, season, 'deleted' AS action
FROM baseline_agg_player_season
ANTI JOIN agg_player_season USING (player_id, competition_id, season)
