SELECT player_id, valuation_date,
       CASE WHEN amount >= 0 THEN TRY_CAST(round(amount, 2) AS DECIMAL(14, 2)) END AS market_value_in_eur,
       CAST(TRY_CAST(club_id AS INTEGER) AS BIGINT) AS current_club_id,
       'real' AS origin
FROM judged_player_valuations
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY player_id, valuation_date ORDER BY row_id DESC) = 1
