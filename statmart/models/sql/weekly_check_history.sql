WITH runs AS (SELECT DISTINCT run_date FROM landing_files),
landed AS MATERIALIZED ${accepted_records},
fact_player_stats AS (FROM landed WHERE table_name = 'fact_player_stats'),
dim_players AS (FROM landed WHERE table_name = 'dim_players'),
dim_teams AS (FROM landed WHERE table_name = 'dim_teams'),
dim_coaches AS (FROM landed WHERE table_name = 'dim_coaches'),
held AS MATERIALIZED (
    SELECT r.run_date, w.* EXCLUDE (run_date) FROM runs r JOIN ${delivered_winners} w ON w.run_date <= r.run_date
    QUALIFY w.run_date = max(w.run_date) OVER (PARTITION BY r.run_date, player_id, team_id, coach_id)
), marts AS (
    SELECT run_date, round(sum(points * greatest(partners, 1)), 2) AS points
    FROM (SELECT *, count(player_id) OVER (PARTITION BY run_date, player_id) AS partners FROM held)
    LEFT JOIN team_names USING (team_abbreviation)
    GROUP BY run_date, team_name, coach_name
), relation_rows AS (
    SELECT run_date, unnest(['', 'stg_']) || table_name AS relation FROM landed
    UNION ALL SELECT run_date, 'team_names' FROM runs, team_names
    UNION ALL SELECT run_date, 'incremental' FROM held
    UNION ALL SELECT run_date, 'mart' FROM marts
), raw_violations AS (
    SELECT run_date, 'not_null' AS check_name, relation, column_name FROM ${check_not_null}
    UNION ALL SELECT run_date, 'unique', relation, column_name FROM ${check_unique}
    UNION ALL SELECT run_date, 'relationship', relation, column_name FROM ${check_relationships}
), found AS MATERIALIZED (
    SELECT r.run_date, check_name, unnest(['', 'stg_']) || relation || '.' || column_name AS name
    FROM runs r JOIN raw_violations v ON coalesce(v.run_date, r.run_date) = r.run_date
    UNION ALL SELECT run_date, 'not_null', 'incremental.player_id' FROM held WHERE player_id IS NULL
    UNION ALL SELECT run_date, 'not_null', 'incremental.team_id' FROM held WHERE team_id IS NULL
    UNION ALL SELECT run_date, 'min_zero', 'stg_fact_player_stats.points' FROM fact_player_stats WHERE pts < 0
    UNION ALL SELECT run_date, 'min_zero', 'stg_fact_player_stats.rebounds' FROM fact_player_stats WHERE reb < 0
    UNION ALL SELECT run_date, 'min_zero', 'mart.avg_total_points' FROM marts WHERE points < 0
    UNION ALL SELECT run_date, 'not_negative', 'stg_fact_player_stats.*' FROM fact_player_stats
    WHERE least(pts, reb, ast, stl, blk, tov) < 0
), checks AS (
    SELECT *, split_part(name, '.', 1) AS relation, split_part(name, '.', 2) AS column_name
    FROM (
        FROM ${declared_checks}
        UNION ALL VALUES ('not_negative', 'stg_fact_player_stats.*'), ('freshness', 'fact_player_stats.loaded_at')
    ), runs
)
SELECT run_date, relation, column_name, check_name, coalesce(n_rows, 0) AS rows_checked,
       if(check_name = 'freshness', NULL, coalesce(n_found, 0)) AS violations,
       CASE WHEN violations > 0 THEN 'fail' WHEN violations = 0 OR rows_checked > 0 THEN 'pass' ELSE 'error' END AS status
FROM checks
LEFT JOIN (SELECT *, count(*) AS n_rows FROM relation_rows GROUP BY ALL) USING (run_date, relation)
LEFT JOIN (SELECT *, count(*) AS n_found FROM found GROUP BY ALL) USING (run_date, check_name, name)
