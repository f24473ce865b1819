WITH checks AS (
    SELECT 'not_null' AS check_name, relation, column_name FROM ${checked_keys}
    UNION SELECT 'unique', relation, column_name FROM ${checked_keys}
    UNION SELECT 'relationship', relation, column_name FROM ${checked_keys} WHERE relation = 'fact_player_stats'
    UNION SELECT 'relationship', 'dim_coaches', 'team_id'
    EXCEPT SELECT 'unique', 'fact_player_stats', 'team_id'
), expected AS (
    SELECT unnest((SELECT list(DISTINCT run_date) FROM ${checked_keys} WHERE run_date IS NOT NULL)) AS run_date, *
    FROM checks
    WHERE relation != 'team_names'
), found AS (
    SELECT 'not_null' AS check_name, relation, column_name, run_date FROM ${check_not_null}
    UNION ALL SELECT 'unique', relation, column_name, run_date FROM ${check_unique}
    UNION ALL SELECT 'relationship', relation, column_name, run_date FROM ${check_relationships}
), counted AS (
    SELECT run_date, relation, column_name, check_name, count(found.relation) AS violations
    FROM expected LEFT JOIN found USING (run_date, relation, column_name, check_name)
    GROUP BY run_date, relation, column_name, check_name
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status,
       violations - lag(violations) OVER (PARTITION BY relation, column_name, check_name ORDER BY run_date) AS change
FROM counted
