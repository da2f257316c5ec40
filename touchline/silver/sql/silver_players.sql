SELECT player_id, p.name, p.position, sub_position, date_of_birth, country_of_citizenship, foot,
       CASE WHEN height BETWEEN 0 AND 260 THEN CAST(height AS INTEGER) END AS height_in_cm,
       c.club_id AS current_club_id,
       CASE WHEN amount >= 0 THEN TRY_CAST(round(amount, 2) AS DECIMAL(14, 2)) END AS market_value_in_eur
FROM judged_players p
LEFT JOIN silver_clubs c ON c.club_id = p.club_id
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY row_id DESC) = 1
