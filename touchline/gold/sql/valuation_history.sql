SELECT player_id, valuation_date, CAST(year(valuation_date - INTERVAL 6 MONTH) AS INTEGER) AS season, club_id,
       market_value_in_eur AS market_value
FROM silver_player_valuations
LEFT JOIN silver_clubs ON club_id = current_club_id
