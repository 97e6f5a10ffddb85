SELECT source_file, source_line, utc AS released_utc, CAST(utc AS DATE) AS txn_date,
       utc IS NULL AND regexp_matches(coalesce(release_date, ''), '[^\t-\r\x85\pZ]') AS is_rejected
FROM payment_rows LEFT JOIN payment_times ON time_text = release_date
