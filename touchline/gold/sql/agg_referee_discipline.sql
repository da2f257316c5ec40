-- Half-up rounding in whole numbers: (2 * scale * numerator + denominator) // (2 * denominator).
SELECT *,
       CAST(((yellow_cards + red_cards) * 90 * 20000 + minutes) // nullif(2 * minutes, 0) * 0.0001 AS DECIMAL(18, 4))
           AS cards_per_90,
       CAST(((yellow_cards + red_cards) * 2000 + matches) // (2 * matches) * 0.001 AS DECIMAL(18, 3)) AS cards_per_match
FROM (
    SELECT referee, season, count(DISTINCT game_id) AS matches, CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards,
           CAST(sum(red_cards) AS BIGINT) AS red_cards, CAST(sum(minutes_played) AS BIGINT) AS minutes
    FROM silver_appearances
    JOIN silver_games USING (game_id)
    GROUP BY ALL
)
