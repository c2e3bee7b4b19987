-- Replay-stable id of every distinct message.
SELECT DISTINCT topic, "partition", "offset",
       topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS id
FROM app_records
