WITH totals AS (
    SELECT 'agg_player_season' AS aggregate_name, ['rows', 'matches', 'goals', 'assists', 'minutes'] AS measures,
           CAST([count(*), sum(matches), sum(goals), sum(assists), sum(minutes)] AS DECIMAL(28, 2)[]) AS amounts
    FROM agg_player_season
    UNION ALL
    SELECT 'agg_club_season', ['rows', 'matches', 'goals_for', 'goals_against', 'points'],
           CAST([count(*), sum(matches), sum(goals_for), sum(goals_against), sum(points)] AS DECIMAL(28, 2)[])
    FROM agg_club_season
    UNION ALL
    SELECT 'agg_club_season', ['squad_value'], CAST([sum(squad_value)] AS DECIMAL(28, 2)[]) FROM agg_club_season
    UNION ALL
    SELECT 'agg_events_15min', ['rows', 'total_events'], CAST([count(*), sum(total_events)] AS DECIMAL(28, 2)[])
    FROM agg_events_15min
    UNION ALL
    SELECT 'agg_referee_discipline', ['rows', 'matches', 'yellow_cards', 'red_cards', 'minutes'],
           CAST([count(*), sum(matches), sum(yellow_cards), sum(red_cards), sum(minutes)] AS DECIMAL(28, 2)[])
    FROM agg_referee_discipline
    UNION ALL
    SELECT 'agg_home_away', ['rows', 'matches', 'home_wins', 'draws', 'away_wins'],
           CAST([count(*), sum(matches), sum(home_wins), sum(draws), sum(away_wins)] AS DECIMAL(28, 2)[])
    FROM agg_home_away
)
SELECT aggregate_name, measure, coalesce(amount, 0) AS total
FROM (SELECT aggregate_name, unnest(measures) AS measure, unnest(amounts) AS amount FROM totals)
