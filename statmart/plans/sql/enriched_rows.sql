-- Every combination of a staged fact row with its run's player, team and coach rows.
SELECT f.line_id, f.run_date, f.player_id, p.player_name, f.team_id, t.team_abbreviation, c.coach_id,
       c.first_name || ' ' || c.last_name AS coach_name,
       f.* EXCLUDE (line_id, run_date, player_id, team_id),
       [f.line_id, p.line_id, t.line_id, c.line_id] AS delivery_order
FROM ${stage_player_stats} f
LEFT JOIN dim_players p ON p.run_date = f.run_date AND p.player_id = f.player_id
LEFT JOIN dim_teams t ON t.run_date = f.run_date AND t.team_id = f.team_id
LEFT JOIN dim_coaches c ON c.run_date = f.run_date AND c.team_id = f.team_id
