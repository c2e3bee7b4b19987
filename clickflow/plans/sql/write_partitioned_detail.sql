-- Detail rows stored per (date, hour) partition.
SELECT strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, strftime(epoch_ms(ts_ms), '%H') AS hour, count(*) AS rows
FROM events GROUP BY ALL
