SELECT scope, team_id, max_loaded_at, date_diff('microsecond', max_loaded_at, checked_at) / 1e6 AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 7 * 86400 THEN 'error'
            WHEN age_seconds > 3 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'table' AS scope, NULL::BIGINT AS team_id, max(loaded_at) AS max_loaded_at FROM fact_player_stats
    UNION ALL
    SELECT 'team', team_id, max(loaded_at) FROM fact_player_stats WHERE team_id IS NOT NULL GROUP BY team_id
), (SELECT (max(run_date) + 1)::TIMESTAMP AS checked_at FROM fact_player_stats)
