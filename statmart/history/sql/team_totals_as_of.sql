WITH weeks AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 7 DAY))::DATE AS as_of_date
    FROM fact_player_stats
)
SELECT as_of_date, team_id, count(*) AS players, sum(pts) AS total_points, sum(mins) AS total_minutes,
       avg(impact) AS avg_impact
FROM (
    SELECT * FROM weeks JOIN ${weekly_lines} ON run_date <= as_of_date
    QUALIFY run_date = max(run_date) OVER (PARTITION BY as_of_date, player_id, team_id)
)
GROUP BY as_of_date, team_id
