WITH rates AS (
    SELECT run_date, player_id, team_id, impact, pts / mins AS pts, reb / mins AS reb, ast / mins AS ast,
           stl / mins AS stl, blk / mins AS blk
    FROM ${weekly_lines}
    WHERE mins >= 48
), names AS (
    SELECT run_date, player_id, first(player_name ORDER BY line_id) AS player_name FROM dim_players GROUP BY ALL
)
SELECT run_date, metric, player_id, team_id, player_name, metric_value,
       (rank() OVER (PARTITION BY run_date, metric ORDER BY metric_value DESC))::INT AS place
FROM (FROM rates UNPIVOT (metric_value FOR metric IN (impact, pts, reb, ast, stl, blk)))
LEFT JOIN names USING (run_date, player_id)
QUALIFY place <= 10
