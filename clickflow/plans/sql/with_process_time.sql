-- Each event with this run's load time (only the id set is fixed).
SELECT id, CAST(now() AS TIMESTAMPTZ) AS process_time FROM events
