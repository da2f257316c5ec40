SELECT club_id, c.name, l.competition_id, l.name AS competition_name, stadium_name, squad_size, average_age
FROM silver_clubs c
LEFT JOIN silver_competitions l ON l.competition_id = c.domestic_competition_id
