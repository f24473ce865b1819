WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no,
           lead(run_date) OVER (ORDER BY run_date) AS next_run
    FROM (SELECT DISTINCT run_date FROM dim_players)
), listed AS (
    SELECT * REPLACE (if(isfinite(age), age, NULL) AS age) FROM dim_players JOIN runs USING (run_date)
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, player_id ORDER BY line_id) = 1
), versions AS (
    SELECT player_id, player_name, nickname, age, min(run_date) AS valid_from,
           last(next_run ORDER BY run_no) AS valid_to
    FROM (
        SELECT *, run_no - row_number() OVER (PARTITION BY player_id, player_name, nickname, age ORDER BY run_no)
               AS stretch
        FROM listed
    )
    GROUP BY player_id, player_name, nickname, age, stretch
)
SELECT v.*, CASE WHEN l.player_id IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'absent' END AS end_reason
FROM versions v LEFT JOIN listed l ON l.player_id = v.player_id AND l.run_date = v.valid_to
