SELECT table_name, row_id, fault[1] AS rule_id, fault[2] AS failed_column
FROM judged_rows
WHERE fault IS NOT NULL
