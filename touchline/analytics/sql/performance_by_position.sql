SELECT *, coalesce(goals * 90 / nullif(minutes, 0), 0) AS goals_per_90,
       coalesce(assists * 90 / nullif(minutes, 0), 0) AS assists_per_90,
       coalesce(cards * 90 / nullif(minutes, 0), 0) AS cards_per_90
FROM (
    SELECT p.position, sub_position, count(DISTINCT player_id) AS players, count(*) AS appearances,
           CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists,
           CAST(sum(yellow_cards + red_cards) AS BIGINT) AS cards, CAST(sum(minutes_played) AS BIGINT) AS minutes
    FROM silver_appearances
    JOIN silver_players p USING (player_id)
    GROUP BY ALL
)
