-- The files that were resent, each with the name of its resend.
WITH delivered AS (
    SELECT 'payment' AS source_type, source_file FROM payment_rows
    UNION SELECT 'settlement', source_file FROM settlement_rows
)
SELECT a.*, b.source_file AS resent_file
FROM delivered a JOIN delivered b USING (source_type)
WHERE contains(a.source_file, '.') AND b.source_file = regexp_replace(a.source_file, '(\.[^.]*)$', '_r2\1')
