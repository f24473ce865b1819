WITH rates AS (
    SELECT run_date, player_id, team_id, metric, total / mins AS rate,
           median(total / mins) OVER (PARTITION BY run_date, metric) AS median_rate
    FROM ${weekly_lines} UNPIVOT (total FOR metric IN (pts, reb, ast, stl, blk, tov))
    WHERE mins >= 48
)
SELECT *, median(abs(rate - median_rate)) OVER (PARTITION BY run_date, metric) AS mad,
       (rate - median_rate) / nullif(mad, 0) AS deviation
FROM rates
QUALIFY abs(deviation) > 20
