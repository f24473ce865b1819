SELECT player_id, count(*) AS teams, sum(mins) AS mins, sum(pts) AS pts, sum(reb) AS reb, sum(ast) AS ast,
       sum(stl) AS stl, sum(blk) AS blk, sum(tov) AS tov, sum(plus_minus) AS plus_minus,
       sum(if(w_pct BETWEEN 0 AND 1, played * w_pct, NULL)) / sum(if(w_pct BETWEEN 0 AND 1, played, NULL)) AS w_pct,
       sum(if(fg_pct BETWEEN 0 AND 1, played * fg_pct, NULL)) / sum(if(fg_pct BETWEEN 0 AND 1, played, NULL)) AS fg_pct,
       sum(if(fg3_pct BETWEEN 0 AND 1, played * fg3_pct, NULL)) / sum(if(fg3_pct BETWEEN 0 AND 1, played, NULL))
           AS fg3_pct,
       sum(if(ft_pct BETWEEN 0 AND 1, played * ft_pct, NULL)) / sum(if(ft_pct BETWEEN 0 AND 1, played, NULL)) AS ft_pct,
       sum(production) FILTER (played IS NOT NULL) / sum(played) FILTER (production IS NOT NULL) AS impact
FROM (SELECT *, if(mins > 0, mins, NULL) AS played FROM ${current_lines})
GROUP BY player_id
