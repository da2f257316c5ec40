SELECT coalesce(CAST(season AS VARCHAR), 'all') AS scope, count(*) AS club_seasons,
       CASE WHEN count(DISTINCT squad_value) > 1 AND count(DISTINCT points) > 1 THEN corr(points, squad_value) END
           AS correlation,
       CASE WHEN count(DISTINCT squad_value) > 1 THEN regr_slope(points, squad_value / 1e6) END AS points_per_million
FROM agg_club_season
WHERE squad_value IS NOT NULL
GROUP BY ROLLUP (season)
