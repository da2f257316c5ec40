SELECT a.*, coalesce(own_date, g.game_date) AS game_date,
       CASE WHEN appearance_id IS NULL OR length(appearance_id) > 40 THEN ['E10', 'appearance_id']
            WHEN date_text IS NOT NULL AND own_date IS NULL THEN ['E04', 'date']
            WHEN g.game_id IS NULL THEN ['E07', 'game_id']
            WHEN p.player_id IS NULL THEN ['E07', 'player_id']
            WHEN c.club_id IS NULL THEN ['E07', 'player_club_id']
            WHEN goals < 0 THEN ['E06', 'goals']
            WHEN assists < 0 THEN ['E06', 'assists']
            WHEN yellow_cards < 0 THEN ['E06', 'yellow_cards']
            WHEN red_cards < 0 THEN ['E06', 'red_cards']
            WHEN minutes_played NOT BETWEEN 0 AND 130 THEN ['E06', 'minutes_played']
       END AS fault
FROM (
    SELECT row_id, as_text(appearance_id) AS appearance_id, as_integer(game_id) AS game_id,
           as_integer(player_id) AS player_id, as_integer(player_club_id) AS player_club_id,
           as_text(date) AS date_text, as_date(date) AS own_date, as_integer(goals) AS goals,
           as_integer(assists) AS assists, as_integer(yellow_cards) AS yellow_cards,
           as_integer(red_cards) AS red_cards, as_integer(minutes_played) AS minutes_played
    FROM raw_appearances
) a
LEFT JOIN silver_games g ON g.game_id = a.game_id
LEFT JOIN silver_players p ON p.player_id = a.player_id
LEFT JOIN silver_clubs c ON c.club_id = a.player_club_id
