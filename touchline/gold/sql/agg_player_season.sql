SELECT player_id, competition_id, season, count(*) AS matches, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(minutes_played) AS BIGINT) AS minutes,
       CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards, CAST(sum(red_cards) AS BIGINT) AS red_cards,
       CAST(season - year(date_of_birth) AS INTEGER) AS age
FROM silver_appearances
JOIN silver_games USING (game_id)
JOIN silver_players USING (player_id)
GROUP BY ALL
