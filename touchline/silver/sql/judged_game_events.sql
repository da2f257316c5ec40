SELECT e.*, coalesce(own_date, g.game_date) AS game_date,
       CASE WHEN length(game_event_id) > 64 THEN ['E10', 'game_event_id']
            WHEN date_text IS NOT NULL AND own_date IS NULL THEN ['E04', 'date']
            WHEN g.game_id IS NULL THEN ['E07', 'game_id']
            WHEN c.club_id IS NULL THEN ['E07', 'club_id']
            WHEN minute NOT BETWEEN 0 AND 130 THEN ['E06', 'minute']
       END AS fault
FROM (
    SELECT row_id, loaded_at,
           coalesce(as_text(game_event_id), md5(concat_ws('|',
               nullif(r.game_id, ''), nullif(r.date, ''), nullif(r.minute, ''), nullif(r.type, ''),
               nullif(r.club_id, ''), nullif(r.player_id, ''), nullif(r.description, ''),
               nullif(r.player_in_id, ''), nullif(r.player_assist_id, '')))) AS game_event_id,
           as_integer(game_id) AS game_id, as_text(date) AS date_text, as_date(date) AS own_date,
           as_integer(minute) AS minute, as_label(type) AS type, as_integer(club_id) AS club_id,
           as_integer(player_id) AS player_id, as_text(description) AS description,
           as_integer(player_in_id) AS player_in_id, as_integer(player_assist_id) AS player_assist_id
    FROM raw_game_events r
) e
LEFT JOIN silver_games g ON g.game_id = e.game_id
LEFT JOIN silver_clubs c ON c.club_id = e.club_id
