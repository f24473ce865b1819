SELECT player_id, team_id, impact, rank() OVER (ORDER BY impact DESC) AS overall_rank,
       100 * cume_dist() OVER (ORDER BY impact) AS overall_percentile,
       100 * cume_dist() OVER (PARTITION BY team_id ORDER BY impact) AS team_percentile
FROM ${current_lines}
WHERE impact IS NOT NULL
