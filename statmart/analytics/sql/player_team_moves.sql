SELECT player_id, (row_number() OVER w)::INT AS move_no, team_id AS from_team_id, lead(team_id) OVER w AS to_team_id,
       lead(first_run) OVER w AS moved_on, impact AS impact_before, lead(impact) OVER w AS impact_after
FROM ${current_lines}
WINDOW w AS (PARTITION BY player_id ORDER BY first_run, team_id)
QUALIFY to_team_id IS NOT NULL
