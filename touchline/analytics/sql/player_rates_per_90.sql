SELECT player_id, name, minutes, goals, cards, goals_per_90, cards_per_90
FROM established_players
JOIN silver_players USING (player_id)
