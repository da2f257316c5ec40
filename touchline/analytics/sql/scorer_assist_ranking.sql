SELECT competition_id, season, player_id, name, goals, assists,
       coalesce(goals * 90 / nullif(minutes, 0), 0) AS goals_per_90,
       rank() OVER (PARTITION BY competition_id, season ORDER BY goals DESC) AS scorer_rank,
       rank() OVER (PARTITION BY competition_id, season ORDER BY assists DESC) AS assist_rank
FROM agg_player_season
JOIN silver_players USING (player_id)
