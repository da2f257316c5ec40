WITH valued AS (SELECT * FROM valuation_history WHERE market_value IS NOT NULL AND club_id IS NOT NULL),
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(valuation_date)), max(valuation_date),
           INTERVAL 1 MONTH)))
               AS month_end
    FROM valued
)
SELECT club_id, month_end, count(*) AS players, CAST(sum(market_value) AS DECIMAL(24, 2)) AS squad_value,
       max(market_value) AS top_value
FROM (
    SELECT *
    FROM valued
    JOIN months ON month_end BETWEEN valuation_date AND valuation_date + 365
    QUALIFY row_number() OVER (PARTITION BY player_id, month_end ORDER BY valuation_date DESC) = 1
)
GROUP BY ALL
