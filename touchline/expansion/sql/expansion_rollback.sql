SELECT table_name, synthetic_rows AS rows_deleted, real_rows AS rows_left, true AS restored
FROM expansion_run
WHERE table_name NOT IN ('competitions', 'clubs', 'players')
