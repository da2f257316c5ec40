SELECT cell, count(*) AS occurrences, as_integer(cell) AS as_integer,
       CAST(round(as_number(cell), 2) AS DECIMAL(18, 2)) AS as_number
FROM (
    SELECT average_age AS cell FROM raw_clubs
    UNION ALL SELECT attendance FROM raw_games
    UNION ALL SELECT minutes_played FROM raw_appearances
    UNION ALL SELECT market_value_in_eur FROM raw_player_valuations
)
WHERE cell IS NOT NULL
GROUP BY cell
