SELECT v.*,
       CASE WHEN valuation_date IS NULL THEN ['E04', 'date'] WHEN p.player_id IS NULL THEN ['E07', 'player_id'] END
           AS fault
FROM (
    SELECT row_id, as_integer(player_id) AS player_id, as_date(date) AS valuation_date,
           as_number(market_value_in_eur) AS amount, as_integer(current_club_id) AS club_id
    FROM raw_player_valuations
) v
LEFT JOIN silver_players p ON p.player_id = v.player_id
