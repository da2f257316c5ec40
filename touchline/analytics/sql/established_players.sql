SELECT *, goals * 90 / minutes AS goals_per_90, assists * 90 / minutes AS assists_per_90,
       cards * 90 / minutes AS cards_per_90
FROM (
    SELECT player_id, CAST(sum(minutes_played) AS BIGINT) AS minutes, CAST(sum(goals) AS BIGINT) AS goals,
           CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(yellow_cards + red_cards) AS BIGINT) AS cards
    FROM silver_appearances
    GROUP BY player_id
)
WHERE minutes > 900
