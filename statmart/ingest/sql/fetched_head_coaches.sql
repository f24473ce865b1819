SELECT s.run_date, s.team_id, coach_id, first_name, last_name
FROM ${decode_coach_resultsets} s
JOIN ${replayed_calls} c ON c.response_id = s.response_id
SEMI JOIN ${decode_stats_resultset} needed ON needed.run_date = c.run_date AND needed.team_id = c.team_id
WHERE coach_type = 'Head Coach'
QUALIFY row_number() OVER (PARTITION BY s.run_date, s.team_id, coach_id ORDER BY c.team_id, s.set_no, s.row_no) = 1
