WITH raw_violations AS (
    SELECT 'not_null' AS check_name, relation, column_name FROM ${check_not_null}
    UNION ALL SELECT 'unique', relation, column_name FROM ${check_unique}
    UNION ALL SELECT 'relationship', relation, column_name FROM ${check_relationships}
), incremental AS ${incremental_player_stats},
staged AS ${stage_player_stats},
found AS (
    SELECT check_name, unnest(['', 'stg_']) || relation || '.' || column_name AS name FROM raw_violations
    UNION ALL SELECT 'not_null', 'incremental.player_id' FROM incremental WHERE player_id IS NULL
    UNION ALL SELECT 'not_null', 'incremental.team_id' FROM incremental WHERE team_id IS NULL
    UNION ALL SELECT 'min_zero', 'stg_fact_player_stats.points' FROM staged WHERE points < 0
    UNION ALL SELECT 'min_zero', 'stg_fact_player_stats.rebounds' FROM staged WHERE rebounds < 0
    UNION ALL SELECT 'min_zero', 'mart.avg_total_points' FROM ${build_marts} WHERE avg_total_points < 0
)
SELECT split_part(name, '.', 1) AS relation, split_part(name, '.', 2) AS column_name, check_name,
       count(found.name) AS violations, if(violations = 0, 'pass', 'fail') AS status
FROM ${declared_checks} LEFT JOIN found USING (check_name, name)
GROUP BY name, check_name
