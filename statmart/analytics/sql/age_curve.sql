SELECT floor(if(isfinite(age), age, NULL))::BIGINT AS age_years, count(DISTINCT player_id) AS players,
       sum(mins) AS total_minutes, sum(impact * mins) / sum(mins) AS weighted_impact,
       quantile_cont(impact, 0.25) AS impact_p25, quantile_cont(impact, 0.5) AS impact_median,
       quantile_cont(impact, 0.75) AS impact_p75
FROM ${current_lines}
LEFT JOIN (SELECT player_id, first(age ORDER BY run_date DESC, line_id) AS age FROM dim_players GROUP BY player_id)
    USING (player_id)
WHERE impact IS NOT NULL
GROUP BY age_years
