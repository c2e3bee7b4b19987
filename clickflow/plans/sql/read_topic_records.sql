-- Distinct messages with their position and text.
SELECT DISTINCT topic, "partition", "offset", append_time, decode(value) AS value FROM app_records
WHERE topic IN ('app_log', 'app_log_retry')
