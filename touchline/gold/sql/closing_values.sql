SELECT *
FROM valuation_history
WHERE market_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY valuation_date DESC) = 1
