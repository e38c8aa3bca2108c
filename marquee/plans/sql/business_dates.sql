WITH today AS (SELECT run_id, mode, (as_of AT TIME ZONE 'UTC' + INTERVAL 330 MINUTE)::DATE AS d FROM capture_runs)
SELECT run_id, d AS date_for FROM today WHERE mode = 'daily'
UNION ALL SELECT run_id, (d + INTERVAL (i) DAY)::DATE FROM today, range(1, 4) t(i) WHERE mode = 'advance'
