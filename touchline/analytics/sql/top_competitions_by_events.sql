SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS INTEGER) AS place, name, count(*) AS total_events
FROM fact_match_events
JOIN silver_competitions USING (competition_id)
GROUP BY name
QUALIFY place <= 20
