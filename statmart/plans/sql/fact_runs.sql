-- The runs of the fact, each with the one before it.
SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
FROM (SELECT DISTINCT run_date FROM fact_player_stats)
