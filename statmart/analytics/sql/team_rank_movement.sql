WITH ranked AS (
    SELECT run_date, team_id, round(avg(impact)::DECIMAL(30, 9), 2)::DOUBLE AS avg_player_impact,
           rank() OVER (PARTITION BY run_date ORDER BY avg_player_impact DESC) AS impact_rank
    FROM ${weekly_lines}
    WHERE impact IS NOT NULL
    GROUP BY run_date, team_id
)
SELECT t.*, p.impact_rank AS previous_rank, p.impact_rank - t.impact_rank AS places_gained
FROM ranked t
JOIN ${fact_runs} r ON r.run_date = t.run_date
LEFT JOIN ranked p ON p.team_id = t.team_id AND p.run_date = r.previous_run_date
