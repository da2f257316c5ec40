SELECT player_id, CAST(strftime(valuation_date, '%Y%m%d') AS INTEGER) AS date_key, club_id,
       market_value AS market_value_in_eur, false AS is_synthetic
FROM valuation_history
