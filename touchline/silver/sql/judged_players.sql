SELECT *,
       CASE WHEN player_id IS NULL OR player_id NOT BETWEEN 0 AND 2147483647 THEN ['E10', 'player_id']
            WHEN birth_text IS NOT NULL AND date_of_birth IS NULL THEN ['E04', 'date_of_birth']
       END AS fault
FROM (
    SELECT row_id, as_integer(player_id) AS player_id, as_label(name) AS name, as_label(r.position) AS position,
           as_label(sub_position) AS sub_position, as_text(date_of_birth) AS birth_text,
           as_date(date_of_birth) AS date_of_birth, as_label(country_of_citizenship) AS country_of_citizenship,
           as_label(foot) AS foot, as_integer(height_in_cm) AS height, as_integer(current_club_id) AS club_id,
           as_number(market_value_in_eur) AS amount
    FROM raw_players r
)
