WITH sources AS (
    SELECT 'payment' AS source_type, count(*) AS source_rows FROM payment_rows
    UNION ALL SELECT 'settlement', count(*) FROM settlement_rows
), rejected AS (
    SELECT source_type, count(DISTINCT (source_file, source_line)) AS n FROM clean_amounts WHERE is_bad GROUP BY ALL
)
SELECT source_type, source_rows, coalesce(n, 0) AS rejected_rows, count(amount) AS component_count,
       count(*) FILTER (amount = 0) AS zero_count, count(matched_rule_id) AS matched_count,
       count(amount) - count(matched_rule_id) AS unmatched_count, count(*) FILTER (match_ambiguous) AS ambiguous_count
FROM sources LEFT JOIN rejected USING (source_type) LEFT JOIN ledger USING (source_type)
GROUP BY ALL
