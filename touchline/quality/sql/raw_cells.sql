SELECT 'competitions' AS table_name, * FROM raw_competitions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_no, loaded_at, source_file))))
UNION ALL SELECT 'clubs', * FROM raw_clubs
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_no, loaded_at, source_file))))
UNION ALL SELECT 'players', * FROM raw_players
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_no, loaded_at, source_file))))
UNION ALL SELECT 'games', * FROM raw_games
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_no, loaded_at, source_file))))
UNION ALL SELECT 'appearances', * FROM raw_appearances
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_no, loaded_at, source_file))))
UNION ALL SELECT 'game_events', * FROM raw_game_events
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_no, loaded_at, source_file))))
UNION ALL SELECT 'player_valuations', * FROM raw_player_valuations
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_no, loaded_at, source_file))))
