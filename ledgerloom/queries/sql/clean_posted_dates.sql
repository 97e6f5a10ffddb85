WITH converted AS (
    SELECT source_file, source_line,
           regexp_replace(coalesce(posted_date, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
           CASE WHEN regexp_full_match(trimmed, '[+-]?\d+\.[+-]?\d+\.[+-]?\d+')
                THEN TRY_CAST(string_split(trimmed, '.') AS INTEGER[]) END AS p,
           TRY(CAST(DATE '2000-01-01' + to_months((p[3] - 2000) * 12 + p[2] - 1) AS DATE) + (p[1] - 1)) AS rolled
    FROM settlement_rows
)
SELECT source_file, source_line, IF(year(rolled) BETWEEN 1 AND 9999, rolled, NULL) AS txn_date,
       txn_date IS NULL AND trimmed <> '' AS is_rejected
FROM converted
