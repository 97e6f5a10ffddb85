-- Lists every pair, which the Spark job never does.
WITH paid_at AS (
    SELECT order_id, candidate, utc
    FROM (
        SELECT order_id, unnest(['date_time', 'release_date']) AS candidate,
               unnest([date_time, release_date]) AS time_text
        FROM payment_rows WHERE order_id <> ''
    ) LEFT JOIN payment_times USING (time_text)
), posted_at AS (
    SELECT order_id, try_strptime(posted_date_time, '%d.%m.%Y %H:%M:%S UTC') AS parsed,
           IF(strftime(parsed, '%d.%m.%Y %H:%M:%S UTC') = posted_date_time AND year(parsed) > 0, parsed, NULL) AS posted
    FROM settlement_rows
), pairs AS (FROM paid_at JOIN posted_at USING (order_id))
SELECT candidate, count(order_id) AS pair_count, count(*) FILTER (utc = posted) AS same_second,
       count(*) FILTER (utc <> posted AND utc::DATE = posted::DATE) AS same_day,
       count(*) FILTER (utc::DATE <> posted::DATE) AS different_day,
       count(order_id) FILTER (utc IS NULL OR posted IS NULL) AS unreadable
FROM (VALUES ('date_time'), ('release_date')) c(candidate) LEFT JOIN pairs USING (candidate) GROUP BY ALL
