SELECT *, CASE WHEN club_id IS NULL OR club_id NOT BETWEEN 0 AND 2147483647 THEN ['E10', 'club_id'] END AS fault
FROM (
    SELECT row_id, as_integer(club_id) AS club_id, as_label(name) AS name,
           as_text(domestic_competition_id) AS league_id, as_label(stadium_name) AS stadium_name,
           as_integer(squad_size) AS squad, as_number(average_age) AS age
    FROM raw_clubs
)
