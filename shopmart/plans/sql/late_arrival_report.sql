-- First-arrival lag of events per event day, in lag classes.
WITH firsts AS (
    SELECT id, min(created_at) AS created_at, min(ingested_at) AS first_arrival
    FROM web_events GROUP BY id
), lags AS (
    SELECT created_at, (epoch_us(first_arrival) - epoch_us(created_at)) / 1e6 AS lag FROM firsts
)
SELECT CAST(created_at AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE lag <= 3600) AS within_1h,
       count(*) FILTER (WHERE lag > 3600 AND lag <= 86400) AS within_24h,
       count(*) FILTER (WHERE lag > 86400 AND lag <= 259200) AS within_72h,
       count(*) FILTER (WHERE lag > 259200) AS over_72h,
       CAST(max(floor(lag)) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY 1
