-- The canonical key of every raw_text in a table named texts.
SELECT raw_text,
       trim(regexp_replace(upper(replace(trimmed, 'ß', 'SS')), '[ \t_-]+', '_', 'g'), '_') AS canonical_key,
       lower(trimmed) = 'any' AS is_any
FROM (
    SELECT DISTINCT raw_text, regexp_replace(raw_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed
    FROM texts
)
