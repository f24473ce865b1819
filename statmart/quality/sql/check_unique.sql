SELECT relation, column_name, run_date, key_value, count(*) AS occurrences
FROM ${checked_keys}
WHERE key_value IS NOT NULL AND NOT (relation = 'fact_player_stats' AND column_name = 'team_id')
GROUP BY relation, column_name, run_date, key_value
HAVING count(*) > 1
