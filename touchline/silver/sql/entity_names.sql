SELECT unnest(['competitions', 'clubs', 'players', 'games', 'appearances', 'game_events', 'player_valuations'])
    AS table_name
