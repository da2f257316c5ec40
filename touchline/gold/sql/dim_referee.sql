SELECT DISTINCT referee FROM silver_games
