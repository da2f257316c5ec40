SELECT *
FROM club_results
LEFT JOIN (
    SELECT club_id, season, CAST(sum(market_value) AS DECIMAL(24, 2)) AS squad_value
    FROM closing_values_with_club GROUP BY ALL
) USING (club_id, season)
