WITH comparisons AS (
    SELECT *, unnest(['impact', 'w_pct', 'fg_pct']) AS metric FROM ${fact_runs} WHERE previous_run_date IS NOT NULL
), readings AS (
    SELECT run_date AS read_on, metric, reading FROM ${weekly_lines}
    UNPIVOT (reading FOR metric IN (impact, w_pct, fg_pct))
), steps AS (
    SELECT c.*,
           count(*) FILTER (read_on = run_date) OVER pair AS n_values,
           count(*) FILTER (read_on < run_date) OVER pair AS previous_n_values,
           count(*) FILTER (read_on = run_date) OVER (pair ORDER BY reading) AS up_to,
           count(*) FILTER (read_on < run_date) OVER (pair ORDER BY reading) AS previous_up_to
    FROM comparisons c
    LEFT JOIN readings r ON r.metric = c.metric AND read_on BETWEEN previous_run_date AND run_date
    WINDOW pair AS (PARTITION BY run_date, c.metric)
)
SELECT run_date, metric, previous_run_date, n_values, previous_n_values,
       max(abs(up_to / nullif(n_values, 0) - previous_up_to / nullif(previous_n_values, 0))) AS ks_distance
FROM steps
GROUP BY run_date, metric, previous_run_date, n_values, previous_n_values
