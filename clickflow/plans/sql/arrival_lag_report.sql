-- How late events reach the broker, per hour of event time.
, lags AS (SELECT strftime(epoch_ms(ts_ms), '%Y%m%d') AS date, strftime(epoch_ms(ts_ms), '%H') AS hour,
                  epoch_ms(append_time) - ts_ms AS lag_ms FROM events)
SELECT date, hour, count(*) AS events, count(*) FILTER (WHERE lag_ms > 5000) AS late_5s,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late_1h, count(*) FILTER (WHERE lag_ms < 0) AS ahead,
       max(lag_ms) AS max_lag_ms
FROM lags GROUP BY ALL
