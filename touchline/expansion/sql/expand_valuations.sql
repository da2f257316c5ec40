WITH proposals AS (
    SELECT player_id, v.valuation_date + unnest([14, 28, 42]) AS valuation_date, v.valuation_date AS source_date,
           market_value_in_eur AS source_value, current_club_id, 'sintetico' AS origin
    FROM silver_player_valuations v
)
SELECT *
FROM (
    SELECT *
    FROM proposals
    ANTI JOIN silver_player_valuations USING (player_id, valuation_date)
    QUALIFY row_number() OVER (PARTITION BY player_id, valuation_date ORDER BY source_date) = 1
)
QUALIFY row_number() OVER (ORDER BY player_id, valuation_date) <= (SELECT count(*) FROM silver_player_valuations)
