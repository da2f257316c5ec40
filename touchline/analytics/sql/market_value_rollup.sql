SELECT season,
       CASE grouping(zone, country, league) WHEN 0 THEN 'competition' WHEN 1 THEN 'country' WHEN 3 THEN 'confederation'
            ELSE 'total' END AS level,
       coalesce(zone, '') AS confederation, coalesce(country, '') AS country_name,
       coalesce(league, '') AS competition_id,
       count(*) AS players, CAST(sum(market_value) AS DECIMAL(24, 2)) AS market_value
FROM (
    SELECT season, market_value, coalesce(confederation, 'Desconocido') AS zone,
           coalesce(country_name, 'Desconocido') AS country, coalesce(competition_id, 'Desconocido') AS league
    FROM closing_values_with_club
    JOIN silver_clubs USING (club_id)
    LEFT JOIN silver_competitions ON competition_id = domestic_competition_id
)
GROUP BY season, ROLLUP (zone, country, league)
