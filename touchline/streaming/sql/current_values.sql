SELECT player_id, valuation_date, market_value_in_eur, current_club_id,
       lag(valuation_date) OVER history AS previous_date, lag(market_value_in_eur) OVER history AS previous_value
FROM silver_player_valuations
WINDOW history AS (PARTITION BY player_id ORDER BY valuation_date)
QUALIFY lead(valuation_date) OVER history IS NULL
