WITH loads AS (
    SELECT *, [w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus] AS measures
    FROM ${finite_fact}
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, team_id, loaded_at ORDER BY run_date DESC, line_id) = 1
), openers AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, team_id ORDER BY loaded_at DESC) AS remaining
    FROM loads
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY player_id, team_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (line_id, run_date, loaded_at, production, impact, measures, remaining), loaded_at AS valid_from,
       lead(loaded_at) OVER in_order AS valid_to, remaining - lead(remaining, 1, 0) OVER in_order AS loads
FROM openers
WINDOW in_order AS (PARTITION BY player_id, team_id ORDER BY loaded_at)
