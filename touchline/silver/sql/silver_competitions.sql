SELECT * EXCLUDE (row_id, fault)
FROM judged_competitions
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY competition_id ORDER BY row_id DESC) = 1
