SELECT CAST(row_number() OVER (ORDER BY summed_cards_per_90 DESC NULLS LAST, referee) AS INTEGER) AS place,
       referee, seasons, summed_cards_per_90,
       CAST((cards * 90 * 20000 + minutes) // nullif(2 * minutes, 0) * 0.0001 AS DECIMAL(18, 4)) AS overall_cards_per_90
FROM (
    SELECT referee, count(*) AS seasons, CAST(sum(cards_per_90) AS DECIMAL(22, 4)) AS summed_cards_per_90,
           CAST(sum(yellow_cards + red_cards) AS BIGINT) AS cards, CAST(sum(minutes) AS BIGINT) AS minutes
    FROM agg_referee_discipline
    GROUP BY referee
)
QUALIFY place <= 20
