WITH latest_run AS (FROM fact_player_stats WHERE run_date = (SELECT max(run_date) FROM fact_player_stats)),
sides AS (
    SELECT *, true AS is_stored FROM ${incremental_player_stats}
    UNION ALL
    (WITH fact_player_stats AS (FROM latest_run) SELECT *, false FROM ${incremental_player_stats})
)
SELECT player_id, team_id, coach_id,
       CASE WHEN bool_and(is_stored) THEN 'only_stored'
            WHEN NOT bool_or(is_stored) THEN 'only_rebuilt'
            WHEN count(DISTINCT [win_percentage, minutes_played, field_goal_pct, three_point_pct, free_throw_pct,
                                 rebounds, assists, steals, blocks, turnovers, points, plus_minus]) > 1
                THEN 'measures_differ'
            WHEN count(DISTINCT [player_name, team_abbreviation, coach_name]) > 1 THEN 'names_differ' END AS status,
       max(loaded_at) FILTER (is_stored) AS stored_loaded_at, max(loaded_at) FILTER (NOT is_stored) AS rebuilt_loaded_at
FROM sides
GROUP BY player_id, team_id, coach_id
HAVING status IS NOT NULL
