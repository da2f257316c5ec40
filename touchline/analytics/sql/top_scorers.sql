SELECT CAST(row_number() OVER (ORDER BY goals DESC, player_id, competition_id, season) AS INTEGER) AS place,
       player_id, name, competition_id, season, goals
FROM agg_player_season
JOIN silver_players USING (player_id)
QUALIFY place <= 20
