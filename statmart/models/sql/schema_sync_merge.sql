WITH new_rows AS (
    WITH fact_player_stats AS (SELECT *, NULL::DOUBLE AS plus_minus FROM fact_player_stats_v2)
    SELECT * FROM ${finite_fact} JOIN (SELECT DISTINCT line_id, gp FROM fact_player_stats_v2) USING (line_id)
)
SELECT line_id, run_date, player_id, team_id, gp, w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts,
       loaded_at
FROM (
    SELECT *, 1 AS precedence FROM new_rows
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(trunc(pts) AS BIGINT) AS pts), 2 AS precedence FROM ${finite_fact}
)
QUALIFY row_number() OVER (PARTITION BY player_id, team_id ORDER BY precedence, run_date DESC, line_id) = 1
