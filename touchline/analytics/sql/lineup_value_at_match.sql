SELECT game_id, player_club_id AS club_id, count(*) AS appearances, count(market_value) AS valued_appearances,
       CAST(sum(market_value) AS DECIMAL(24, 2)) AS lineup_value,
       CAST(max(game_date - valuation_date) AS INTEGER) AS max_value_age_days
FROM silver_appearances a
ASOF LEFT JOIN (SELECT * FROM valuation_history WHERE market_value IS NOT NULL) v
    ON v.player_id = a.player_id AND v.valuation_date <= a.game_date
GROUP BY game_id, player_club_id
