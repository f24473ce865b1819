SELECT s.response_id AS stats_response_id, r.response_id AS roster_response_id, s.league_id, s.run_date, r.team_id,
       date_diff('microsecond', fetched_at, requested_at) / 1e6 AS delay_seconds
FROM stats_responses s
LEFT JOIN (FROM roster_responses WHERE outcome = 'ok') r
    ON r.league_id = s.league_id AND r.run_date = s.run_date
   AND requested_at BETWEEN fetched_at AND fetched_at + INTERVAL 30 MINUTE
