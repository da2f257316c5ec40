SELECT s.player_id, s.season, s.output * 90 / s.minutes AS output_per_90,
       earlier.output * 90 / earlier.minutes AS previous_output_per_90, market_value,
       CAST(total AS DOUBLE) / valued AS season_mean_value
FROM regular_seasons s
JOIN regular_seasons earlier ON earlier.player_id = s.player_id AND earlier.season = s.season - 1
JOIN (
    SELECT *, sum(market_value) OVER (PARTITION BY season) AS total, count(*) OVER (PARTITION BY season) AS valued
    FROM closing_values
) v ON v.player_id = s.player_id AND v.season = s.season
WHERE s.output * earlier.minutes < earlier.output * s.minutes AND market_value * valued > total
