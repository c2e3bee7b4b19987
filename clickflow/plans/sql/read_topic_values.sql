-- Text value of every distinct message of the event topics.
SELECT decode(value) AS value
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM app_records WHERE topic IN ('app_log', 'app_log_retry'))
