SELECT CAST(row_number() OVER (ORDER BY points DESC, club_id) AS INTEGER) AS place, club_id, name, season, points
FROM club_results
JOIN silver_clubs USING (club_id)
WHERE season = (SELECT max(season) FROM silver_games)
QUALIFY place <= 20
