SELECT team_id, count(*) AS total_players, 100 * avg(w_pct) AS win_pct, avg(impact) AS avg_player_impact,
       sum(pts) AS total_points, sum(reb) AS total_rebounds, sum(ast) AS total_assists, max(run_date) AS last_run_date
FROM ${current_lines}
GROUP BY team_id
