WITH punctual AS (
    SELECT f.* FROM landing_files f JOIN ${stream_delivery_readiness} USING (league_id, run_date)
    WHERE (modified_at > first_file_at + INTERVAL 480 SECONDS) IS NOT TRUE
), marts AS MATERIALIZED (
    SELECT *, (total_players, win_pct, avg_player_impact, avg_total_points, avg_total_rebounds, avg_total_assists,
               avg_total_steals, avg_total_blocks, avg_total_turnovers) AS figures
    FROM (
        (WITH landing_files AS (FROM punctual) SELECT 'old' AS age, * FROM ${landing_to_mart})
        UNION ALL SELECT 'new', * FROM ${landing_to_mart}
    )
)
SELECT coalesce(n.team_name, o.team_name) AS team_name, coalesce(n.coach_name, o.coach_name) AS coach_name,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed'
            WHEN o.figures IS DISTINCT FROM n.figures THEN 'restated' ELSE 'unchanged' END AS change_type,
       n.* EXCLUDE (age, team_name, coach_name, figures), o.avg_total_points AS old_points, o.impact_rank AS old_rank
FROM (FROM marts WHERE age = 'old') o
FULL JOIN (FROM marts WHERE age = 'new') n
    ON o.team_name IS NOT DISTINCT FROM n.team_name AND o.coach_name IS NOT DISTINCT FROM n.coach_name
