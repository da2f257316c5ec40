SELECT p.position, CAST(season - year(date_of_birth) AS INTEGER) AS age, count(*) AS player_seasons,
       avg(market_value) AS mean_value, median(CAST(market_value AS DOUBLE)) AS median_value,
       max(market_value) AS max_value
FROM closing_values
JOIN silver_players p USING (player_id)
WHERE date_of_birth IS NOT NULL
GROUP BY ALL
