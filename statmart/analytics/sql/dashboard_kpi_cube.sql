WITH ages AS (SELECT run_date, player_id, first(age ORDER BY line_id) AS age FROM dim_players GROUP BY ALL),
codes AS (SELECT run_date, team_id, first(team_abbreviation ORDER BY line_id) AS code FROM dim_teams GROUP BY ALL),
lines AS (
    SELECT *, unnest(['team_age', 'team', 'age', 'all']) AS grain,
           CASE WHEN isfinite(age) IS NOT TRUE THEN NULL WHEN age < 25 THEN 'under_25' WHEN age < 30 THEN '25_to_29'
                ELSE '30_plus' END AS band
    FROM ${weekly_lines} LEFT JOIN ages USING (run_date, player_id) LEFT JOIN codes USING (run_date, team_id)
)
SELECT run_date, grain, if(grain LIKE 'team%', code, NULL) AS team_abbreviation,
       if(grain LIKE '%age', band, NULL) AS age_band, count(DISTINCT player_id) AS total_players,
       100 * avg(w_pct) AS win_pct, avg(impact) AS avg_player_impact, sum(pts) AS total_points
FROM lines
GROUP BY ALL
