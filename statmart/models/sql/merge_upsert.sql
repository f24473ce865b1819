WITH sides AS (
    SELECT f.*, c.coach_id, f.run_date = (SELECT max(run_date) FROM fact_player_stats) AS is_source,
           [w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus] AS measures
    FROM ${finite_fact} f
    LEFT JOIN dim_coaches c ON c.run_date = f.run_date AND c.team_id = f.team_id
), reduced AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (PARTITION BY is_source, player_id, team_id, coach_id ORDER BY run_date DESC, line_id) = 1
)
SELECT player_id, team_id, coach_id, w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus,
       loaded_at,
       CASE WHEN NOT is_source THEN 'kept'
            WHEN lag(is_source) OVER same_key IS NULL THEN 'inserted'
            WHEN lag(measures) OVER same_key IS DISTINCT FROM measures THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM reduced
WINDOW same_key AS (PARTITION BY player_id, team_id, coach_id ORDER BY is_source)
QUALIFY lead(is_source) OVER same_key IS NULL
