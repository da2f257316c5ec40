WITH entries AS (
    SELECT event_year, 'before' AS kind FROM baseline_fact_match_events
    UNION ALL
    SELECT event_year, 'after' FROM fact_match_events
    UNION ALL
    SELECT event_year, 'inserted' FROM fact_match_events ANTI JOIN baseline_fact_match_events USING (game_event_id)
    UNION ALL
    SELECT event_year, 'unchanged' FROM (SELECT *
        FROM fact_match_events INTERSECT SELECT * FROM baseline_fact_match_events)
    UNION ALL
    SELECT event_year, 'moved' FROM baseline_fact_match_events ANTI
    JOIN fact_match_events USING (game_event_id, event_year)
)
SELECT event_year, count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'inserted') AS rows_inserted,
       count(*) FILTER (kind = 'after') - count(*) FILTER (kind IN ('inserted', 'unchanged')) AS rows_updated,
       count(*) FILTER (kind = 'unchanged') AS rows_unchanged, count(*) FILTER (kind = 'moved') AS moved_out,
       count(*) FILTER (kind = 'after') AS rows_after
FROM entries
GROUP BY event_year
