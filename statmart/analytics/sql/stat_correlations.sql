WITH rates AS (
    SELECT line_id, impact, w_pct, pts / mins AS pts, reb / mins AS reb, ast / mins AS ast, stl / mins AS stl,
           blk / mins AS blk, tov / mins AS tov, plus_minus / mins AS plus_minus
    FROM ${current_lines}
    WHERE mins >= 48 AND impact + w_pct + plus_minus IS NOT NULL
), readings AS (
    SELECT *, rank() OVER (PARTITION BY metric ORDER BY reading)
           + (count(*) OVER (PARTITION BY metric, reading) - 1) / 2
               AS mean_rank
    FROM rates UNPIVOT (reading FOR metric IN (impact, w_pct, pts, reb, ast, stl, blk, tov, plus_minus))
), metrics AS (SELECT unnest(['impact', 'w_pct', 'pts', 'reb', 'ast', 'stl', 'blk', 'tov', 'plus_minus']) AS name)
SELECT x.name AS metric_a, y.name AS metric_b, count(a.line_id) AS n_lines,
       nullif(corr(a.reading, b.reading), 'NaN') AS pearson, nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
FROM metrics x
JOIN metrics y ON x.name < y.name
LEFT JOIN readings a ON a.metric = x.name
LEFT JOIN readings b ON b.metric = y.name AND b.line_id = a.line_id
GROUP BY x.name, y.name
