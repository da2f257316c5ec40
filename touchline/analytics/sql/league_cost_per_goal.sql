WITH leagues AS (
    SELECT domestic_competition_id AS competition_id, season, count(*) AS clubs,
           CAST(sum(squad_value) AS DECIMAL(24, 2)) AS squad_value, CAST(sum(goals_for) AS BIGINT) AS goals
    FROM agg_club_season a
    JOIN silver_clubs USING (club_id)
    WHERE a.squad_value IS NOT NULL AND domestic_competition_id IS NOT NULL
    GROUP BY ALL
),
costs AS (
    SELECT *, CAST(CAST((CAST(squad_value * 200 AS HUGEINT) + goals) // nullif(2 * goals, 0) AS BIGINT) * 0.01
        AS DECIMAL(24, 2))
                  AS cost_per_goal
    FROM leagues
)
SELECT *, CASE WHEN goals > 0 THEN rank() OVER (PARTITION BY season ORDER BY cost_per_goal NULLS LAST) END
    AS efficiency_rank
FROM costs
