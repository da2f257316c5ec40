SELECT *, CAST(strftime(as_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(as_date - INTERVAL 6 MONTH) AS INTEGER) AS season
FROM (
    SELECT cell, count(*) AS occurrences, as_date(cell) AS as_date
    FROM (
        SELECT date_of_birth AS cell FROM raw_players
        UNION ALL SELECT date FROM raw_games
        UNION ALL SELECT date FROM raw_appearances
        UNION ALL SELECT date FROM raw_game_events
        UNION ALL SELECT date FROM raw_player_valuations
    )
    WHERE cell IS NOT NULL
    GROUP BY cell
)
