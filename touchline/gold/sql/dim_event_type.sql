SELECT DISTINCT type AS event_type FROM silver_game_events
