SELECT c.club_id, c.name, l.competition_id AS domestic_competition_id, c.stadium_name,
       CASE WHEN squad BETWEEN 0 AND 32767 THEN CAST(squad AS INTEGER) END AS squad_size,
       CASE WHEN age BETWEEN 0 AND 99.9 THEN CAST(round(age, 1) AS DECIMAL(4, 1)) END AS average_age
FROM judged_clubs c
LEFT JOIN silver_competitions l ON l.competition_id = c.league_id
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY row_id DESC) = 1
