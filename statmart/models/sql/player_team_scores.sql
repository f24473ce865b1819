WITH stats AS ${scored_stats}
SELECT s.player_id, s.team_id, s.team_abbreviation, n.team_name, s.coach_name, s.minutes_played, s.win_percentage,
       s.points, s.assists, s.steals, s.blocks, s.turnovers, s.rebounds, partner.player_impact_score, s.loaded_at
FROM stats s
LEFT JOIN team_names n ON n.team_abbreviation = s.team_abbreviation
LEFT JOIN stats partner ON partner.player_id = s.player_id
