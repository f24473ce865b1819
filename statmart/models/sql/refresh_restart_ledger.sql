WITH runs AS (
    SELECT run_date, count(*) - count(refusal) AS deliveries_loaded, count(refusal) AS deliveries_refused
    FROM ${delivery_log}
    GROUP BY run_date
), versions AS (
    SELECT *, lag(run_date) OVER same_key AS previous_write, lead(run_date, 1, DATE '9999-12-31') OVER same_key AS until
    FROM ${delivered_winners}
    WINDOW same_key AS (PARTITION BY player_id, team_id, coach_id ORDER BY run_date)
), held AS (
    SELECT r.run_date, v.team_abbreviation, v.coach_name
    FROM runs r JOIN versions v ON v.run_date <= r.run_date AND r.run_date < v.until
), facts AS (SELECT run_date FROM ${accepted_records} WHERE table_name = 'fact_player_stats'),
marts AS (SELECT DISTINCT run_date, team_name, coach_name FROM held LEFT JOIN team_names USING (team_abbreviation))
SELECT r.*,
       (SELECT count(*) FROM facts WHERE run_date = r.run_date) AS fact_rows,
       (SELECT count(*) - count(previous_write) FROM versions WHERE run_date = r.run_date) AS keys_inserted,
       (SELECT count(previous_write) FROM versions WHERE run_date = r.run_date) AS keys_updated,
       (SELECT count(*) FROM held WHERE run_date = r.run_date) AS incremental_rows,
       (SELECT count(*) FROM marts WHERE run_date = r.run_date) AS mart_rows
FROM runs r
