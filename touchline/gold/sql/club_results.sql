SELECT club_id, season, count(*) AS matches, CAST(sum(scored) AS BIGINT) AS goals_for,
       CAST(sum(conceded) AS BIGINT) AS goals_against, CAST(sum(earned) AS BIGINT) AS points
FROM match_sides
GROUP BY ALL
