SELECT * FROM silver_competitions
