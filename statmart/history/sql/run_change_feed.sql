WITH lines AS (SELECT run_date, player_id, team_id, measures FROM ${weekly_lines}),
earlier AS (
    SELECT r.run_date, player_id, team_id, measures AS old FROM lines l JOIN ${fact_runs} r
    ON r.previous_run_date = l.run_date
)
SELECT run_date, player_id, team_id,
       CASE WHEN old IS NULL THEN 'insert' WHEN measures IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN array_to_string([
           ['w_pct', 'mins', 'fg_pct', 'fg3_pct', 'ft_pct', 'reb', 'ast', 'stl', 'blk', 'tov', 'pts', 'plus_minus'][k]
           FOR k IN range(1, 13) IF measures[k] IS DISTINCT FROM old[k]
       ], ',') END AS changed_columns
FROM lines FULL JOIN earlier USING (run_date, player_id, team_id)
WHERE measures IS DISTINCT FROM old
