-- Means are rounded in whole cents, since dividing decimals would go through floating point.
WITH months AS (
    SELECT club_id, CAST(year(month_end - INTERVAL 6 MONTH) AS INTEGER) AS season, count(*) AS valued_months,
           CAST(sum(squad_value) * 100 AS HUGEINT) AS cents
    FROM monthly_squad_value
    GROUP BY ALL
),
squads AS (SELECT club_id, season, count(*) AS valued_players FROM closing_values_with_club GROUP BY ALL)
SELECT club_id, season, coalesce(m.valued_months, 0) AS valued_months,
       CAST(CAST((2 * cents + m.valued_months) // (2 * m.valued_months) AS DECIMAL(26, 0)) * 0.01 AS DECIMAL(24, 2))
           AS avg_squad_value,
       coalesce(s.valued_players, 0) AS valued_players,
       CAST(CAST((CAST(200 * squad_value AS HUGEINT) + s.valued_players) // (2 * s.valued_players) AS DECIMAL(26, 0))
           * 0.01 AS DECIMAL(14, 2)) AS avg_player_value
FROM agg_club_season
LEFT JOIN months m USING (club_id, season)
LEFT JOIN squads s USING (club_id, season)
