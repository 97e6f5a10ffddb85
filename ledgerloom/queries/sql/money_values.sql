-- The value of every raw_amount in a table named cells; null if it is unreadable.
SELECT raw_amount,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]*(\.[0-9]*)?') AND length(whole) <= 16
            THEN CAST(IF(bare[1] = '-', '-0', '0') || whole || '.' || cents AS DECIMAL(18, 2))
       END AS amount
FROM (
    SELECT raw_amount,
           replace(regexp_replace(raw_amount, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ',', '') AS bare,
           ltrim(split_part(bare, '.', 1), '+-0') AS whole,
           left(split_part(bare, '.', 2) || '00', 2) AS cents
    FROM (SELECT DISTINCT raw_amount FROM cells)
)
