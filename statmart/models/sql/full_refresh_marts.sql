WITH stats AS ${enriched_rows},
player_team AS (
    SELECT s.*, n.team_name,
           CASE WHEN p.minutes_played > 0
                THEN (p.points + p.rebounds + p.assists + p.steals + p.blocks - p.turnovers) / p.minutes_played
           END AS player_impact_score
    FROM stats s
    LEFT JOIN team_names n ON n.team_abbreviation = s.team_abbreviation
    LEFT JOIN stats p ON p.run_date = s.run_date AND p.player_id = s.player_id
)
SELECT * FROM ${ranked_team_summary}
