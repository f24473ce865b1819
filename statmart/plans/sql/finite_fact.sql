-- The fact with NaN and the infinities as null, and each row's production and impact.
SELECT *, pts + reb + ast + stl + blk - tov AS production, CASE WHEN mins > 0 THEN production / mins END AS impact
FROM (
    SELECT line_id, run_date, player_id, team_id,
           if(isfinite(w_pct), w_pct, NULL) AS w_pct,
           if(isfinite(mins), mins, NULL) AS mins,
           if(isfinite(fg_pct), fg_pct, NULL) AS fg_pct,
           if(isfinite(fg3_pct), fg3_pct, NULL) AS fg3_pct,
           if(isfinite(ft_pct), ft_pct, NULL) AS ft_pct,
           if(isfinite(reb), reb, NULL) AS reb,
           if(isfinite(ast), ast, NULL) AS ast,
           if(isfinite(stl), stl, NULL) AS stl,
           if(isfinite(blk), blk, NULL) AS blk,
           if(isfinite(tov), tov, NULL) AS tov,
           if(isfinite(pts), pts, NULL) AS pts,
           if(isfinite(plus_minus), plus_minus, NULL) AS plus_minus,
           loaded_at
    FROM fact_player_stats
)
