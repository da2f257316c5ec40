SELECT row_id, now.appearance_id,
       CASE WHEN now.fault IS NOT NULL THEN 'rejected' WHEN newest > row_id THEN 'superseded' ELSE 'recovered' END
           AS outcome,
       now.fault[1] AS rule_id
FROM baseline_judged_appearances earlier
JOIN (
    SELECT *, max(row_id) FILTER (fault IS NULL) OVER (PARTITION BY appearance_id) AS newest FROM judged_appearances
) now USING (row_id)
WHERE earlier.fault[1] = 'E07'
