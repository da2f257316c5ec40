WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY valuation_date)
              - row_number() OVER (PARTITION BY player_id, club_id ORDER BY valuation_date) AS island
    FROM valuation_history
    WHERE club_id IS NOT NULL
),
stays AS (
    SELECT player_id, club_id, min(valuation_date) AS first_date, max(valuation_date) AS last_date,
           count(*) AS valuations,
           arg_max(market_value, valuation_date) FILTER (market_value IS NOT NULL) AS last_value
    FROM islands
    GROUP BY player_id, club_id, island
)
SELECT player_id, CAST(row_number() OVER career AS INTEGER) AS spell_no, * EXCLUDE (player_id),
       lead(club_id) OVER career AS next_club_id, lead(first_date) OVER career AS next_first_date
FROM stays
WINDOW career AS (PARTITION BY player_id ORDER BY first_date)
