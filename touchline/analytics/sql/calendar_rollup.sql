WITH activity AS (
    SELECT game_date, 'match' AS kind, home_club_goals + away_club_goals AS scored FROM silver_games
    UNION ALL SELECT game_date, 'appearance', 0 FROM silver_appearances
    UNION ALL SELECT game_date, 'event', 0 FROM silver_game_events
    UNION ALL SELECT valuation_date, 'valuation', 0 FROM silver_player_valuations
)
SELECT d.year, coalesce(d.quarter, 0) AS quarter, coalesce(d.month, 0) AS month,
       CASE grouping(d.quarter, d.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' ELSE 'year' END AS level,
       count(*) FILTER (kind = 'match') AS matches, CAST(coalesce(sum(scored), 0) AS BIGINT) AS goals,
       count(*) FILTER (kind = 'appearance') AS appearances, count(*) FILTER (kind = 'event') AS match_events,
       count(*) FILTER (kind = 'valuation') AS valuations
FROM dim_date d
LEFT JOIN activity ON game_date = full_date
GROUP BY d.year, ROLLUP (d.quarter, d.month)
