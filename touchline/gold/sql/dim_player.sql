SELECT * EXCLUDE (current_club_id, market_value_in_eur) FROM silver_players
