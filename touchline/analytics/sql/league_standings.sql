SELECT *, rank() OVER (PARTITION BY competition_id, season ORDER BY points DESC, goal_difference DESC, goals_for DESC)
    AS place
FROM (
    SELECT competition_id, season, club_id, count(*) AS matches, count(*) FILTER (earned = 3) AS wins,
           count(*) FILTER (earned = 1) AS draws, count(*) FILTER (earned = 0) AS losses,
           CAST(sum(scored) AS BIGINT) AS goals_for, CAST(sum(conceded) AS BIGINT) AS goals_against,
           CAST(sum(scored - conceded) AS BIGINT) AS goal_difference, CAST(sum(earned) AS BIGINT) AS points
    FROM match_sides
    GROUP BY ALL
)
