SELECT appearance_id, game_id, player_id, player_club_id, game_date,
       CAST(if(goals <= 32767, goals, 0) AS INTEGER) AS goals,
       CAST(if(assists <= 32767, assists, 0) AS INTEGER) AS assists,
       CAST(if(yellow_cards <= 32767, yellow_cards, 0) AS INTEGER) AS yellow_cards,
       CAST(if(red_cards <= 32767, red_cards, 0) AS INTEGER) AS red_cards,
       CAST(coalesce(minutes_played, 0) AS INTEGER) AS minutes_played,
       'real' AS origin
FROM judged_appearances
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY row_id DESC) = 1
