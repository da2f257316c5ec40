WITH dates AS (
    SELECT game_date FROM silver_games
    UNION ALL SELECT game_date FROM silver_appearances
    UNION ALL SELECT game_date FROM silver_game_events
    UNION ALL SELECT valuation_date FROM silver_player_valuations
),
span AS (SELECT make_date(year(min(game_date)), 1, 1) AS first_day, make_date(year(max(game_date)), 12, 31) AS last_day
    FROM dates)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre',
        'Diciembre'][month(d)] AS month_name,
       CAST(week(d) AS INTEGER) AS iso_week, CAST(year(d - INTERVAL 6 MONTH) AS INTEGER) AS season
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM span)
