SELECT season, player_id, name, p.position, age, minutes, goals, goals * 90 / minutes AS goals_per_90, market_value,
       row_number() OVER (PARTITION BY season ORDER BY goals * 90 / minutes DESC, market_value NULLS LAST, player_id)
           AS scouting_rank
FROM regular_seasons
JOIN silver_players p USING (player_id)
LEFT JOIN closing_values USING (player_id, season)
WHERE age < 23
