-- The mart of each run_date in the relation player_team, which the enclosing statement defines.
SELECT *, rank() OVER (PARTITION BY run_date ORDER BY avg_player_impact DESC NULLS FIRST) AS impact_rank
FROM (
    SELECT run_date, team_name, coach_name, count(DISTINCT player_id) AS total_players,
           round((100 * avg(win_percentage))::DECIMAL(30, 9), 2)::DOUBLE AS win_pct,
           round(avg(player_impact_score)::DECIMAL(30, 9), 2)::DOUBLE AS avg_player_impact,
           round(sum(points::DECIMAL(30, 9)), 2)::DOUBLE AS avg_total_points,
           round(sum(rebounds::DECIMAL(30, 9)), 2)::DOUBLE AS avg_total_rebounds,
           round(sum(assists::DECIMAL(30, 9)), 2)::DOUBLE AS avg_total_assists,
           round(sum(steals::DECIMAL(30, 9)), 2)::DOUBLE AS avg_total_steals,
           round(sum(blocks::DECIMAL(30, 9)), 2)::DOUBLE AS avg_total_blocks,
           round(sum(turnovers::DECIMAL(30, 9)), 2)::DOUBLE AS avg_total_turnovers
    FROM player_team
    GROUP BY run_date, team_name, coach_name
)
