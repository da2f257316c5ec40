SELECT 'SYN-1-' || a.appearance_id AS appearance_id, g.game_id, player_id, player_club_id, g.game_date, goals, assists,
       yellow_cards, red_cards, minutes_played, g.origin
FROM expand_games g
JOIN silver_appearances a ON a.game_id = g.source_game_id AND pass_no = 1
QUALIFY row_number() OVER (ORDER BY a.game_id, player_id, a.appearance_id) <= (SELECT appearance_quota
    FROM expansion_plan)
